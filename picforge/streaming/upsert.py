"""Keyed result tables for ``foreachBatch`` sinks.

Every micro-batch appends the keys it changed, once, as a partition of its
own; reading takes the latest row of each key.  A batch that is replayed after
a restart replaces its own partition, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from picforge.session import path_exists


def append(batch: DataFrame, batch_id: int, table: str) -> None:
    """Write the changed rows of one micro-batch."""
    batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")


def current(spark: SparkSession, table: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The latest row of every key (empty with ``schema`` before the first batch)."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
                             ).parquet(table)
    values = [c for c in schema.names if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_row"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c)
                           for c in schema.names])
