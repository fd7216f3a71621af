"""Shuffling a corpus of any size into shards for training, in two external passes."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from picforge.llm.tables import bound_batches, column, other_columns, read, small_or_not, written

SHARDS = 24
# Bytes of text that one bucket holds on average; a task shuffles it in memory.
BUCKET_BYTES = 24 << 20


def shuffled_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 17,
                    bucket_bytes: int = BUCKET_BYTES, text: str = "text") -> DataFrame:
    """Shuffle all rows and deal them into ``shards`` shards of equal row count.

    The first pass scatters rows into buckets by a seeded hash of the row's
    place in the input, so that buckets are even however often a document or
    an id repeats.  The second pass applies a Fisher-Yates shuffle to each
    bucket in memory and writes it.  Read one bucket after another, the rows
    are in random order; dealing them out in turn gives shards whose row
    counts differ by one at most.

    Adds ``shard`` (from 0) and ``slot`` (the row's place in its shard, from
    0); all other columns are written along with the texts.  A null text
    counts as empty; repeated rows are kept, each with a slot of its own.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    kept = other_columns(docs, ["shard", "slot"])
    size = docs.agg(F.sum(F.coalesce(F.octet_length(column(text)), F.lit(0)) + 64)).first()[0] or 0
    buckets = max(1, math.ceil(size / bucket_bytes))
    scattered = (docs.select(*[column(c).alias(f"c{i}") for i, c in enumerate(kept)],
                             F.monotonically_increasing_id().alias("row"))
                 .withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "row"), F.lit(buckets))
                             .cast("int")))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in scattered.schema
                           if f.name != "row"] + [T.StructField("place", T.LongType())])

    def shuffle(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("row").drop_columns(["row"])
        order = np.arange(len(bucket))
        np.random.default_rng([seed, bucket["bucket"][0].as_py()]).shuffle(order)  # Fisher-Yates
        return bucket.take(pa.array(order)).append_column("place", pa.array(np.arange(len(order))))

    done = written(scattered.groupBy("bucket").applyInArrow(shuffle, schema), "shuffled")
    # One row per bucket: how many rows come before it.
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = written(done.groupBy("bucket").count().select(
        "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")), "offsets")
    place = F.col("before") + F.col("place")
    return done.join(small_or_not(offsets), "bucket").select(
        *[F.col(f"c{i}").alias(c) for i, c in enumerate(kept)],
        (place % shards).cast("int").alias("shard"),
        F.floor(place / shards).cast("long").alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = SHARDS) -> DataFrame:
    """Shuffle all documents into shards and list where each one went.

    ``law`` names what the shards keep equal: their row counts.  A further
    shard would move rows between all of them, so ``grown_shard`` is null.
    """
    docs = read(spark, tables_dir, "documents").select("doc_id", "text").withColumns({
        "size": (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long"),
        "text_crc32": F.crc32(F.coalesce("text", F.lit("")).cast("binary"))})
    return shuffled_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
