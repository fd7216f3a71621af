"""Row validation with reasons: clean rows go on, the rest are quarantined.

Every check is a column expression; the first failing check names the reason
and ``valid`` is true exactly when there is none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from picforge.functions.detections import products_array
from picforge.functions.strict_json import parse_whole
from picforge.session import spread


def first_reason(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first check whose condition is true, else null."""
    expr = None
    for name, cond in checks:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def with_reason(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    reason = first_reason(checks)
    return df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def validate_detections(detections: DataFrame) -> DataFrame:
    """``object_key, respond, valid, reason, n_products`` for every detection.

    Reasons in order: null_key, null_respond, bad_json (not strict JSON),
    no_products (Products missing, or neither an array nor a string holding one).
    """
    r = F.col("respond")
    doc = parse_whole(r)
    parsed = spread(detections).select(
        "object_key", "respond", doc.isNotNull().alias("_json"),
        F.try_variant_get(products_array(doc), "$", "array<variant>").alias("_products"))
    checked = with_reason(parsed, [
        ("null_key", F.col("object_key").isNull()),
        ("null_respond", r.isNull()),
        ("bad_json", ~F.col("_json")),
        ("no_products", F.col("_products").isNull()),
    ])
    return checked.withColumn(
        "n_products", F.when(F.col("valid"), F.size("_products"))).drop("_json", "_products")


# Copies of one row that a task lists at a time.
REPEAT_CHUNK = 10_000


def validate_pictures(pics: DataFrame) -> DataFrame:
    """``epid, fileid, stdclassid, valid, reason`` for every picture row.

    Reasons in order: null_epid, null_class, null_fileid, unsafe_fileid (empty,
    or holding '/', '\\' or '..'), repeat (of identical rows, all but one).
    Identical rows are counted (partially before the shuffle) and listed again
    from their count; a long run of repeats is listed in chunks by many tasks.
    """
    cols = ["epid", "fileid", "stdclassid"]
    counted = pics.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    few = counted.where(F.col("_n") <= REPEAT_CHUNK).withColumn("_from", F.lit(1).cast("long"))
    many = counted.where(F.col("_n") > REPEAT_CHUNK).withColumn("_from", F.explode(
        F.sequence(F.lit(1).cast("long"), "_n", F.lit(REPEAT_CHUNK).cast("long"))))
    last = F.least(F.col("_from") + REPEAT_CHUNK - 1, F.col("_n"))
    numbered = few.unionByName(many.repartition(*cols, "_from")).select(
        *cols, F.explode(F.sequence("_from", last)).alias("_copy"))
    fid = F.col("fileid")
    checked = with_reason(numbered, [
        ("null_epid", F.col("epid").isNull()),
        ("null_class", F.col("stdclassid").isNull()),
        ("null_fileid", fid.isNull()),
        ("unsafe_fileid", (fid == "") | fid.contains("/") | fid.contains("\\") | fid.contains("..")),
        ("repeat", F.col("_copy") > 1),
    ])
    return checked.select("epid", "fileid", "stdclassid", "valid", "reason")


def validate_accounts(accounts: DataFrame) -> DataFrame:
    """``id, live, issue``: live is delflag = 0; issue names a value that will not join or match."""
    c = F.col("cluster")
    return accounts.select(
        "id",
        F.coalesce(F.col("delflag") == 0, F.lit(False)).alias("live"),
        first_reason([
            ("null_delflag", F.col("delflag").isNull()),
            ("null_cluster", c.isNull()),
            ("untrimmed_cluster", c != F.trim(c)),
            ("cased_cluster", c != F.lower(c)),
        ]).alias("issue"),
    )
