"""Ranking within groups: top-k with a map-side limit, and full numbering without one.

``top_per_group`` uses ``row_number`` under a ``seq <= k`` filter; with
``spark.sql.optimizer.windowGroupLimitThreshold`` at least k the optimizer adds
a per-group limit before the shuffle, so a hot group sends at most k rows per
map task.  Two such steps keep the last one small.

``number_within_groups`` numbers *every* row of each group.  Groups small
enough for one task use a plain window; when a group is hot,
``spread_numbering`` range-partitions rows on (group, order), each task
numbers its slice, and per-slice counts (one row per partition and group) give
each slice's offset, so a group holding a third of all rows is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from picforge.session import broadcast_if_small, materialize


GROUP_PARTS = 64
LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_per_group(df: DataFrame, key: str, order: list[Column], k: int, seq: str = "seq",
                  parts: int = GROUP_PARTS) -> DataFrame:
    """Rows with 1-based ``row_number`` over ``order`` within ``key`` at most ``k``.

    Each group is first cut to ``k`` rows in ``parts`` parts by input task, so
    the task that ranks the group receives ``parts * k`` rows at most, however
    many tasks found rows of it.
    """
    spark = df.sparkSession
    if int(spark.conf.get(LIMIT_SETTING)) < k:
        spark.conf.set(LIMIT_SETTING, str(k))
    dealt = df.withColumn("_part", F.spark_partition_id() % parts)
    for by in ([key, "_part"], [key]):
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        dealt = dealt.withColumn(seq, rank).where(F.col(seq) <= k)
    return dealt.drop("_part")


# Largest group a single task numbers with a plain window; above it the group
# is spread over range partitions.
SINGLE_TASK_GROUP_ROWS = 5_000_000


def number_within_groups(df: DataFrame, key: str, order: list[Column], seq: str = "seq",
                         partitions: int | None = None,
                         single_task_rows: int = SINGLE_TASK_GROUP_ROWS) -> DataFrame:
    """Add a 1-based position of each row within its ``key`` group, in ``order``.

    Equal to ``row_number() over (partition by key order by ...)``.  The
    largest group is measured first (a partial aggregation); when every group
    fits ``single_task_rows`` the window runs as is, otherwise the rows are
    numbered over range partitions so no task holds a hot group.
    """
    largest = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0]
    if largest is None or largest <= single_task_rows:
        return df.withColumn(seq, F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    return spread_numbering(df, key, order, seq, partitions)


def spread_numbering(df: DataFrame, key: str, order: list[Column], seq: str = "seq",
                     partitions: int | None = None) -> DataFrame:
    """``number_within_groups`` over range partitions, for groups too large for one task."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(key).asc_nulls_first(), *order]
    ranged = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    # monotonically_increasing_id is (partition << 33) + index within the partition.
    # The numbered slices are used twice (slice sizes, then the rows), so they are written.
    indexed = materialize(ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33)
    ), "numbered")
    slices = indexed.groupBy("_part", key).agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    slices = broadcast_if_small(slices.select(
        F.col("_part").alias("_s_part"), F.col(key).alias("_s_key"), "_first", "_offset"
    ))
    joined = indexed.join(
        slices, (F.col("_part") == F.col("_s_part")) & F.col(key).eqNullSafe(F.col("_s_key")), "inner"
    ).drop("_s_part", "_s_key")
    out = joined.withColumn(
        seq, (F.col("_local") - F.col("_first") + 1 + F.col("_offset")).cast("int")
    )
    return out.drop("_part", "_local", "_first", "_offset")
