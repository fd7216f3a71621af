"""A lookup table of the latest resolver reply per request key, kept from a stream.

Per key the reply in force is the one with the greatest ``requested_at`` (ties:
greatest body, null lowest).  The streaming aggregation keeps that maximum in
state, so a late reply with an older time never replaces a newer one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from picforge.operators.resolve import KEY, classify_replies, latest_replies
from picforge.session import is_folder, new_run_dir
from picforge.sources.tables import SCHEMAS, table_path
from picforge.streaming.upsert import append, current

SCHEMA = T.StructType([
    T.StructField("cluster", T.StringType()), T.StructField("epid", T.LongType()),
    T.StructField("fileid", T.StringType()), T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()), T.StructField("url", T.StringType()),
])


def _write(batch: DataFrame, batch_id: int, table: str) -> None:
    rows = classify_replies(batch).select(*KEY, "requested_at", "status", "url")
    append(rows, batch_id, table)


def start(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
          pattern: str = "resolver_responses*.parquet", max_files: int = 1000,
          available_now: bool = True):
    """Start the stream over Parquet files of replies in ``source_dir``."""
    replies = (spark.readStream.schema(SCHEMAS["resolver_responses"])
               .option("pathGlobFilter", pattern).option("maxFilesPerTrigger", max_files)
               .parquet(source_dir))
    writer = (latest_replies(replies).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: _write(batch, batch_id, table)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def resolved_url_cache_stream(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Run the stream over the stored replies until caught up; return the lookup table."""
    target = out_dir or new_run_dir(spark, "resolved-url-cache")
    table = os.path.join(target, "cache")
    checkpoint = os.path.join(target, "checkpoint")
    files = table_path(tables_dir, "resolver_responses")
    # A table is one file among others, or a folder of part files.
    query = (start(spark, files, table, checkpoint, pattern="*") if is_folder(spark, files)
             else start(spark, tables_dir, table, checkpoint, pattern="resolver_responses.parquet"))
    query.awaitTermination()
    return current(spark, table, SCHEMA, KEY)
