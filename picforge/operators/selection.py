"""Filters, joins and group sizes over the catalogue tables.

Comparisons are exact: cluster names, statuses and ids are neither trimmed nor
case-folded.  Null keys never join and a null class never qualifies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from picforge.session import broadcast_if_small

EXCLUDED_CLUSTER = "a14"


def excluding_cluster(df: DataFrame, exclude: str | None, col: str = "cluster") -> DataFrame:
    """Rows whose cluster is known and not exactly ``exclude`` (no-op when ``exclude`` is None)."""
    if exclude is None:
        return df
    return df.where(F.col(col).isNotNull() & (F.col(col) != F.lit(exclude)))


def live_accounts(accounts: DataFrame, exclude_cluster: str | None = None) -> DataFrame:
    """Live accounts (delflag = 0; null is not live) as ``(id, cluster)``."""
    live = accounts.where(F.col("delflag") == 0).select("id", "cluster")
    return excluding_cluster(live, exclude_cluster)


def with_live_account(df: DataFrame, accounts: DataFrame, key: str,
                      exclude_cluster: str | None = None) -> DataFrame:
    """Inner join to live accounts on ``df[key] = accounts.id``, adding ``cluster``.

    Account ids are unique, so each row matches at most once.  The account side
    is broadcast when its counted size allows; the picture side is skewed by
    account (a few old accounts own most pictures), which a broadcast join
    does not mind.
    """
    live = live_accounts(accounts, exclude_cluster).select(
        F.col("id").alias("_account_id"), F.col("cluster").alias("_account_cluster")
    )
    live = broadcast_if_small(live)
    joined = df.join(live, df[key] == live["_account_id"], "inner").drop("_account_id")
    return joined.withColumnRenamed("_account_cluster", "cluster")


def lookup(rows: DataFrame, side: DataFrame, on: dict[str, str]) -> DataFrame:
    """Left join adding the columns of ``side``, matched by ``on`` (column of ``rows`` to that
    of ``side``); the key columns of ``side`` go.

    The side is written first: its size decides whether it is broadcast, and
    if both sides shuffle, adaptive execution can split a hot key.  Rows with
    a null key match nothing and are dealt over all tasks instead of into one.
    """
    side = broadcast_if_small(side.withColumn("_deal_to", F.lit(0).cast("long")))
    incomplete = F.lit(False)
    for key in on:
        incomplete = incomplete | F.col(key).isNull()
    rows = rows.withColumn("_deal", F.when(incomplete, F.monotonically_increasing_id() + 1).otherwise(0))
    match = [rows[a] == side[b] for a, b in on.items()] + [rows["_deal"] == side["_deal_to"]]
    return rows.join(side, match, "left").drop("_deal", "_deal_to", *on.values())


def group_sizes(df: DataFrame, key: str, name: str = "n_rows") -> DataFrame:
    """``count(*)`` per key, repeats counted; the null key forms one group.

    Partial aggregation runs before the shuffle, so a hot key costs one row per
    map task, not one task holding the whole group.
    """
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def large_groups(df: DataFrame, key: str, more_than: int, key_filter: Column | None = None,
                 name: str = "n_rows") -> DataFrame:
    """Non-null keys with more than ``more_than`` rows (strict), optionally only keys passing ``key_filter``."""
    src = df.where(F.col(key).isNotNull())
    if key_filter is not None:
        src = src.where(key_filter)
    return group_sizes(src, key, name).where(F.col(name) > more_than)


def rows_of_groups(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Semi-join: rows of ``df`` whose key is one of ``groups``' keys, in one pass."""
    keys = broadcast_if_small(groups.select(key))
    return df.join(keys, key, "left_semi").select(*df.columns)


def shard_of(key: Column, n: int = 2) -> Column:
    """Non-negative remainder, so negative odd ids fall in shard 1; null stays null."""
    return F.pmod(key, F.lit(n)).cast("int")


def missing_files(manifest: DataFrame, existing: DataFrame, path_col: str = "rel_path") -> DataFrame:
    """Anti-join: manifest rows whose path is not yet present (any length counts as present)."""
    present = existing.select(F.col("rel_path").alias(path_col))
    kept = manifest.where(F.col(path_col).isNotNull()).join(present, path_col, "left_anti")
    return kept.select(*manifest.columns)


def label_of_path(path: Column) -> Column:
    """Text before the first '/' (the whole path if there is none)."""
    return F.substring_index(path, "/", 1)
