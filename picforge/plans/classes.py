"""Class datasets: pictures of large classes, owned by live accounts, exported per class.

A class qualifies by its total row count in ``class_pics`` — repeats and rows
of deleted or unknown accounts included — before the account join.  Rows of
qualifying classes then keep only live accounts, optionally outside one
cluster, and become ``class/fileid.jpg`` targets whose URLs come from the
resolver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from picforge.functions.paths import DEFAULT_RESOLVER_BASE, label_path, unsafe_name
from picforge.operators.resolve import KEY, request_urls, resolve, split_failures
from picforge.operators.selection import (
    EXCLUDED_CLUSTER, excluding_cluster, group_sizes, label_of_path, large_groups, missing_files,
    rows_of_groups, with_live_account,
)
from picforge.operators.validation import validate_accounts, validate_pictures
from picforge.plans.exports import export, run_paths, summarized
from picforge.plans.replies import resolve_sql
from picforge.session import apply_job_settings, broadcast_if_small, new_run_dir
from picforge.sources.tables import read_table

MORE_THAN = 1000
LOWER_BOUND = 1840
RANGE = (1090, 1890)
LISTED_CLASS = 1049
MAX_CLASSES = 10

MANIFEST_COLUMNS = ["stdclassid", "epid", "fileid", "cluster", "rel_path"]
EXPORT_COLUMNS = MANIFEST_COLUMNS + ["url", "status", "n_bytes"]


# ---------------------------------------------------------------- builders

def class_filter(lo: int | None = None, hi: int | None = None,
                 equal: int | None = None) -> F.Column | None:
    """Class predicate: ``hi`` is exclusive and, when both are given, so is ``lo``
    (``lo`` alone is inclusive)."""
    c = F.col("stdclassid")
    if equal is not None:
        return c == equal
    if lo is not None and hi is not None:
        return (c > lo) & (c < hi)
    if lo is not None:
        return c >= lo
    if hi is not None:
        return c < hi
    return None


def qualifying_classes(pics: DataFrame, more_than: int = MORE_THAN, lo: int | None = None,
                       hi: int | None = None, equal: int | None = None) -> DataFrame:
    """Classes with more than ``more_than`` rows within the class predicate."""
    return large_groups(pics, "stdclassid", more_than, key_filter=class_filter(lo, hi, equal))


def _in_range(pics: DataFrame, cond: F.Column | None) -> DataFrame:
    # Rows outside the class predicate can never join a qualifying class; saying
    # so lets the predicate reach the scan of the picture table too.
    return pics if cond is None else pics.where(cond)


def class_rows(pics: DataFrame, accounts: DataFrame, classes: DataFrame,
               exclude: str | None = EXCLUDED_CLUSTER) -> DataFrame:
    """Rows of the given classes owned by live accounts outside ``exclude``, with ``rel_path``."""
    rows = rows_of_groups(pics, classes, "stdclassid")
    rows = with_live_account(rows, accounts, "epid", exclude)
    return rows.withColumn("rel_path", label_path(F.col("stdclassid"), F.col("fileid")))


def manifest(pics: DataFrame, accounts: DataFrame, lo: int = LOWER_BOUND,
             more_than: int = MORE_THAN, exclude: str | None = EXCLUDED_CLUSTER) -> DataFrame:
    """Pictures of large classes from ``lo`` up, for live accounts outside ``exclude``."""
    classes = qualifying_classes(pics, more_than, lo=lo)
    return class_rows(_in_range(pics, class_filter(lo)), accounts, classes, exclude).select(
        *MANIFEST_COLUMNS)


def positioned_classes(pics: DataFrame, lo: int, hi: int, more_than: int = MORE_THAN,
                       descending: bool = True) -> DataFrame:
    """Qualifying classes strictly between ``lo`` and ``hi`` with their processing position.

    The position is a window over the qualifying classes only, a table with
    one row per class.
    """
    classes = qualifying_classes(pics, more_than, lo=lo, hi=hi)
    order = F.col("stdclassid").desc() if descending else F.col("stdclassid").asc()
    return classes.withColumn("pos", F.row_number().over(Window.orderBy(order)))


def range_manifest(pics: DataFrame, accounts: DataFrame, lo: int = RANGE[0], hi: int = RANGE[1],
                   more_than: int = MORE_THAN, exclude: str | None = EXCLUDED_CLUSTER) -> DataFrame:
    """Pictures of large classes strictly between the bounds, with ``class_pos`` (descending)."""
    classes = positioned_classes(pics, lo, hi, more_than).select(
        F.col("stdclassid").alias("_cls"), F.col("pos").alias("class_pos"))
    classes = broadcast_if_small(classes)
    src = _in_range(pics, class_filter(lo, hi))
    rows = src.join(classes, src["stdclassid"] == classes["_cls"], "inner").drop("_cls")
    rows = with_live_account(rows, accounts, "epid", exclude)
    rows = rows.withColumn("rel_path", label_path(F.col("stdclassid"), F.col("fileid")))
    return rows.select("stdclassid", "class_pos", "epid", "fileid", "cluster", "rel_path")


def bad_picture_input() -> F.Column:
    """A picture row that cannot become a safe file: fileid null, empty, or with '/' or '..'."""
    fid = F.col("fileid")
    return fid.isNull() | unsafe_name(fid)


# ---------------------------------------------------------------- jobs

def _pics(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_job_settings(spark)
    return read_table(spark, tables_dir, "class_pics")


def _accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "accounts")


def class_group_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of pictures per class, the null class included."""
    return group_sizes(_pics(spark, tables_dir), "stdclassid")


def rows_of_large_classes(spark: SparkSession, tables_dir: str,
                          more_than: int = MORE_THAN) -> DataFrame:
    """All pictures of classes with more than ``more_than`` pictures, in one pass."""
    pics = _pics(spark, tables_dir)
    return rows_of_groups(pics, qualifying_classes(pics, more_than), "stdclassid")


def class_1049_rows(spark: SparkSession, tables_dir: str, cls: int = LISTED_CLASS) -> DataFrame:
    """Pictures of one class, by exact equality."""
    return _pics(spark, tables_dir).where(F.col("stdclassid") == cls)


def class_range_rows(spark: SparkSession, tables_dir: str, lo: int = RANGE[0],
                     hi: int = RANGE[1]) -> DataFrame:
    """Pictures whose class lies strictly between the bounds."""
    c = F.col("stdclassid")
    return _pics(spark, tables_dir).where((c > lo) & (c < hi))


def first_ten_classes(spark: SparkSession, tables_dir: str, n: int = MAX_CLASSES,
                      more_than: int = MORE_THAN) -> DataFrame:
    """The ``n`` smallest qualifying class ids with their ascending position."""
    classes = qualifying_classes(_pics(spark, tables_dir), more_than)
    top = classes.orderBy("stdclassid").limit(n)
    return top.withColumn("pos", F.row_number().over(Window.orderBy("stdclassid"))).select(
        "stdclassid", "n_rows", "pos")


def ordered_classes(spark: SparkSession, tables_dir: str, lo: int = RANGE[0], hi: int = RANGE[1],
                    more_than: int = MORE_THAN) -> DataFrame:
    """Qualifying classes of the range export with their descending processing position."""
    return positioned_classes(_pics(spark, tables_dir), lo, hi, more_than).select(
        "stdclassid", "n_rows", "pos")


def cluster_exclusion(spark: SparkSession, tables_dir: str,
                      exclude: str = EXCLUDED_CLUSTER) -> DataFrame:
    """Accounts whose cluster is known and not exactly the excluded one."""
    return excluding_cluster(_accounts(spark, tables_dir), exclude)


def live_account_join(spark: SparkSession, tables_dir: str,
                      exclude: str | None = None) -> DataFrame:
    """Each picture with its live owner's cluster (optionally outside one cluster)."""
    pics = _pics(spark, tables_dir)
    return with_live_account(pics, _accounts(spark, tables_dir), "epid", exclude).select(
        "epid", "fileid", "stdclassid", "cluster")


def class_manifest(spark: SparkSession, tables_dir: str, lo: int = LOWER_BOUND,
                   more_than: int = MORE_THAN, exclude: str | None = EXCLUDED_CLUSTER) -> DataFrame:
    """Manifest of the class export from ``lo`` up."""
    return manifest(_pics(spark, tables_dir), _accounts(spark, tables_dir), lo, more_than, exclude)


def class_range_manifest(spark: SparkSession, tables_dir: str, lo: int = RANGE[0],
                         hi: int = RANGE[1], more_than: int = MORE_THAN,
                         exclude: str | None = EXCLUDED_CLUSTER) -> DataFrame:
    """Manifest of the class-range export, with class processing positions."""
    return range_manifest(_pics(spark, tables_dir), _accounts(spark, tables_dir), lo, hi,
                          more_than, exclude)


def resolve_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each distinct request key of the class manifest to its first URL."""
    m = class_manifest(spark, tables_dir)
    return resolve(m, read_table(spark, tables_dir, "resolver_responses"))


def resolver_request_urls(spark: SparkSession, tables_dir: str,
                          base: str = DEFAULT_RESOLVER_BASE) -> DataFrame:
    """Resolver request URL for each distinct request key of the class manifest."""
    return request_urls(class_manifest(spark, tables_dir), base)


def request_failure_split(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Resolve outcomes with ``failed``/``error``; failed requests also go to a side table."""
    outcomes = split_failures(resolve_urls(spark, tables_dir)).select(
        *KEY, "failed", "error")
    target = out_dir or new_run_dir(spark, "resolve-outcomes")
    outcomes.write.mode("errorifexists").parquet(os.path.join(target, "outcomes"))
    written = spark.read.parquet(os.path.join(target, "outcomes"))
    written.where("failed").write.mode("errorifexists").parquet(os.path.join(target, "failed"))
    return written


def class_url_listing(spark: SparkSession, tables_dir: str, cls: int = LISTED_CLASS,
                      more_than: int = MORE_THAN, max_classes: int = MAX_CLASSES,
                      exclude: str | None = EXCLUDED_CLUSTER) -> DataFrame:
    """Resolved URLs of one class's pictures, any prefix kept; nothing is downloaded."""
    pics = _pics(spark, tables_dir)
    classes = qualifying_classes(pics, more_than, equal=cls).orderBy("stdclassid").limit(max_classes)
    rows = class_rows(_in_range(pics, class_filter(equal=cls)), _accounts(spark, tables_dir),
                      classes, exclude)
    outcome = resolve(rows, read_table(spark, tables_dir, "resolver_responses")).select(
        *[F.col(k).alias(f"_r_{k}") for k in KEY], "status", "url")
    joined = rows.join(outcome, [rows[k] == outcome[f"_r_{k}"] for k in KEY], "left")
    return joined.select("stdclassid", "epid", "fileid", "cluster",
                         F.coalesce(F.col("status"), F.lit("bad_input")).alias("status"), "url")


def missing_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class manifest rows whose target file is not in the dataset folder yet."""
    m = class_manifest(spark, tables_dir)
    return missing_files(m, read_table(spark, tables_dir, "existing_files"))


def _class_export(spark: SparkSession, tables_dir: str, m: DataFrame, purpose: str,
                  root: str | None, transport=None, blobs: DataFrame | None = None) -> DataFrame:
    fresh_root, outcomes = run_paths(spark, purpose)
    target = root or fresh_root
    if transport is None and blobs is None:
        blobs = read_table(spark, tables_dir, "blobs")
    out = export(m.select(*MANIFEST_COLUMNS), bad_input=bad_picture_input(),
                 existing=read_table(spark, tables_dir, "existing_files"), blobs=blobs, root=target,
                 outcomes_path=outcomes,
                 replies=read_table(spark, tables_dir, "resolver_responses"),
                 transport=transport)
    return out.select(*EXPORT_COLUMNS)


def class_dataset_export(spark: SparkSession, tables_dir: str, root: str | None = None,
                         lo: int = LOWER_BOUND, transport=None,
                         blobs: DataFrame | None = None) -> DataFrame:
    """Export pictures of large classes from ``lo`` up as ``class/fileid.jpg``.

    With ``root`` the files go there and files already under it count as
    present, so a rerun into the same root resumes an interrupted export;
    without it a fresh folder under the work folder is used.  Bytes come from
    the table ``blobs`` (default: the extract), or from ``transport(url)`` on
    executors when given.
    """
    return _class_export(spark, tables_dir, class_manifest(spark, tables_dir, lo=lo),
                         "class-export", root, transport, blobs)


def class_range_dataset_export(spark: SparkSession, tables_dir: str, root: str | None = None,
                               transport=None, blobs: DataFrame | None = None) -> DataFrame:
    """Export pictures of large classes strictly between 1090 and 1890."""
    return _class_export(spark, tables_dir, class_range_manifest(spark, tables_dir),
                         "class-range-export", root, transport, blobs)


def export_run_summary(spark: SparkSession, tables_dir: str, exported: DataFrame | None = None) -> DataFrame:
    """Class export outcomes counted per class and status, with bytes written.

    ``exported`` is what a finished export returned; without it one is run.
    """
    return summarized(class_dataset_export(spark, tables_dir) if exported is None else exported, "stdclassid")


def export_coverage_per_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each class's distinct target files already present."""
    m = class_manifest(spark, tables_dir).where(F.col("rel_path").isNotNull())
    targets = m.select("stdclassid", "rel_path").distinct()
    present = read_table(spark, tables_dir, "existing_files").select(
        F.col("rel_path").alias("_p"), F.lit(1).alias("_hit"))
    joined = targets.join(present, targets["rel_path"] == present["_p"], "left")
    agg = joined.groupBy("stdclassid").agg(
        F.count(F.lit(1)).alias("n_targets"), F.count("_hit").alias("n_present"))
    return agg.withColumn("share", F.col("n_present") / F.col("n_targets"))


def class_sizes_by_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pictures and distinct accounts per (class, cluster) among live accounts."""
    rows = live_account_join(spark, tables_dir)
    return rows.groupBy("stdclassid", "cluster").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("epid").alias("n_accounts"))


def duplicate_picture_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Picture ids occurring more than once, with the classes and accounts sharing them."""
    pics = _pics(spark, tables_dir).where(F.col("fileid").isNotNull())
    combos = pics.groupBy("fileid", "epid", "stdclassid").agg(F.count(F.lit(1)).alias("_n"))
    per_id = combos.groupBy("fileid").agg(
        F.sum("_n").alias("n_rows"),
        F.count_distinct("stdclassid").alias("n_classes"),
        F.count_distinct("epid").alias("n_accounts"),
        F.count(F.lit(1)).alias("_combos"),
    )
    return per_id.where(F.col("n_rows") > 1).select(
        "fileid", F.col("n_rows").cast("long").alias("n_rows"), "n_classes", "n_accounts",
        (F.col("n_rows") - F.col("_combos")).cast("long").alias("exact_repeats"))


def approx_distinct_pictures_per_class(spark: SparkSession, tables_dir: str,
                                       rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct pictures per class."""
    return _pics(spark, tables_dir).groupBy("stdclassid").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("fileid", rsd).cast("double").alias("n_distinct_est"))


def picture_rows_validation(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Validate class pictures before export: clean rows and a quarantine with reasons."""
    checked = validate_pictures(_pics(spark, tables_dir))
    target = os.path.join(out_dir or new_run_dir(spark, "picture-validation"), "rows")
    # One job writes both outputs: valid=true holds the clean rows, valid=false
    # the quarantine with its reasons.
    checked.write.mode("errorifexists").partitionBy("valid").parquet(target)
    written = spark.read.parquet(target)
    return written.select("epid", "fileid", "stdclassid", F.col("valid").cast("boolean").alias("valid"),
                          "reason")


def accounts_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live flag and cluster problems of every account."""
    return validate_accounts(_accounts(spark, tables_dir))


def dataset_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, bytes and empty files per label of the dataset folder."""
    files = read_table(spark, tables_dir, "existing_files")
    return files.groupBy(label_of_path(F.col("rel_path")).alias("label")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("n_bytes"),
        F.count(F.when(F.col("length") == 0, 1)).alias("n_empty"))


# ---------------------------------------------------------------- SQL restatements (DuckDB)
# Plain-SQL statements of what the jobs above return, over the tables as views.

CLASS_GROUP_SIZES_SQL = """
SELECT stdclassid, count(*) AS n_rows FROM class_pics GROUP BY stdclassid
"""

ROWS_OF_LARGE_CLASSES_SQL = """
SELECT p.epid, p.fileid, p.stdclassid FROM class_pics p
WHERE p.stdclassid IN (SELECT stdclassid FROM class_pics WHERE stdclassid IS NOT NULL
                       GROUP BY stdclassid HAVING count(*) > 1000)
"""

CLASS_1049_ROWS_SQL = "SELECT epid, fileid, stdclassid FROM class_pics WHERE stdclassid = 1049"

CLASS_RANGE_ROWS_SQL = """
SELECT epid, fileid, stdclassid FROM class_pics WHERE stdclassid > 1090 AND stdclassid < 1890
"""

FIRST_TEN_CLASSES_SQL = """
SELECT stdclassid, n_rows, CAST(row_number() OVER (ORDER BY stdclassid) AS INTEGER) AS pos
FROM (SELECT stdclassid, count(*) AS n_rows FROM class_pics WHERE stdclassid IS NOT NULL
      GROUP BY stdclassid HAVING count(*) > 1000 ORDER BY stdclassid LIMIT 10)
"""

ORDERED_CLASSES_SQL = """
SELECT stdclassid, n_rows, CAST(row_number() OVER (ORDER BY stdclassid DESC) AS INTEGER) AS pos
FROM (SELECT stdclassid, count(*) AS n_rows FROM class_pics
      WHERE stdclassid > 1090 AND stdclassid < 1890
      GROUP BY stdclassid HAVING count(*) > 1000)
"""

CLUSTER_EXCLUSION_SQL = """
SELECT id, delflag, cluster FROM accounts WHERE cluster IS NOT NULL AND cluster <> 'a14'
"""

LIVE_ACCOUNT_JOIN_SQL = """
SELECT p.epid, p.fileid, p.stdclassid, a.cluster
FROM class_pics p JOIN accounts a ON p.epid = a.id AND a.delflag = 0
"""

CLASS_MANIFEST_SQL = """
WITH q AS (SELECT stdclassid FROM class_pics WHERE stdclassid >= 1840
           GROUP BY stdclassid HAVING count(*) > 1000)
SELECT p.stdclassid, p.epid, p.fileid, a.cluster,
       CAST(p.stdclassid AS VARCHAR) || '/' || p.fileid || '.jpg' AS rel_path
FROM class_pics p JOIN q ON p.stdclassid = q.stdclassid
JOIN accounts a ON p.epid = a.id AND a.delflag = 0 AND a.cluster IS NOT NULL AND a.cluster <> 'a14'
"""

CLASS_RANGE_MANIFEST_SQL = """
WITH q AS (SELECT stdclassid, CAST(row_number() OVER (ORDER BY stdclassid DESC) AS INTEGER) AS class_pos
           FROM class_pics WHERE stdclassid > 1090 AND stdclassid < 1890
           GROUP BY stdclassid HAVING count(*) > 1000)
SELECT p.stdclassid, q.class_pos, p.epid, p.fileid, a.cluster,
       CAST(p.stdclassid AS VARCHAR) || '/' || p.fileid || '.jpg' AS rel_path
FROM class_pics p JOIN q ON p.stdclassid = q.stdclassid
JOIN accounts a ON p.epid = a.id AND a.delflag = 0 AND a.cluster IS NOT NULL AND a.cluster <> 'a14'
"""

MISSING_EXPORT_FILES_SQL = f"""
SELECT m.stdclassid, m.epid, m.fileid, m.cluster, m.rel_path FROM ({CLASS_MANIFEST_SQL}) m
WHERE m.rel_path IS NOT NULL AND m.rel_path NOT IN (SELECT rel_path FROM existing_files)
"""

EXPORT_COVERAGE_PER_LABEL_SQL = f"""
SELECT t.stdclassid, count(*) AS n_targets, count(e.rel_path) AS n_present,
       count(e.rel_path) / count(*) AS share
FROM (SELECT DISTINCT stdclassid, rel_path FROM ({CLASS_MANIFEST_SQL}) WHERE rel_path IS NOT NULL) t
LEFT JOIN existing_files e ON t.rel_path = e.rel_path
GROUP BY t.stdclassid
"""

CLASS_SIZES_BY_CLUSTER_SQL = f"""
SELECT stdclassid, cluster, count(*) AS n_rows, count(DISTINCT epid) AS n_accounts
FROM ({LIVE_ACCOUNT_JOIN_SQL}) GROUP BY stdclassid, cluster
"""

DUPLICATE_PICTURE_REPORT_SQL = """
SELECT fileid, count(*) AS n_rows, count(DISTINCT stdclassid) AS n_classes,
       count(DISTINCT epid) AS n_accounts,
       count(*) - count(DISTINCT (epid, fileid, stdclassid)) AS exact_repeats
FROM class_pics WHERE fileid IS NOT NULL GROUP BY fileid HAVING count(*) > 1
"""

ACCOUNTS_VALIDATION_SQL = """
SELECT id, coalesce(delflag = 0, false) AS live,
       CASE WHEN delflag IS NULL THEN 'null_delflag'
            WHEN cluster IS NULL THEN 'null_cluster'
            WHEN cluster <> trim(cluster, ' ') THEN 'untrimmed_cluster'
            WHEN cluster <> lower(cluster) THEN 'cased_cluster' END AS issue
FROM accounts
"""

DATASET_INVENTORY_SQL = """
SELECT split_part(rel_path, '/', 1) AS label, count(*) AS n_files,
       CAST(coalesce(sum(length), 0) AS BIGINT) AS n_bytes,
       count(*) FILTER (WHERE length = 0) AS n_empty
FROM existing_files GROUP BY 1
"""

PICTURE_ROWS_VALIDATION_SQL = """
SELECT epid, fileid, stdclassid, reason IS NULL AS valid, reason FROM (
  SELECT *, CASE WHEN epid IS NULL THEN 'null_epid' WHEN stdclassid IS NULL THEN 'null_class'
                 WHEN fileid IS NULL THEN 'null_fileid'
                 WHEN fileid = '' OR fileid LIKE '%/%' OR fileid LIKE '%\\%' OR fileid LIKE '%..%'
                   THEN 'unsafe_fileid'
                 WHEN row_number() OVER (PARTITION BY epid, fileid, stdclassid) > 1 THEN 'repeat'
            END AS reason
  FROM class_pics)
"""

RESOLVE_URLS_SQL = resolve_sql(CLASS_MANIFEST_SQL)

RESOLVER_REQUEST_URLS_SQL = f"""
SELECT cluster, epid, fileid,
       'https://resolver.example.test/img.do?_cid=' || url_encode(cluster) || '&epid='
       || CAST(epid AS VARCHAR) || '&fileId=' || url_encode(fileid) AS request_url
FROM (SELECT DISTINCT cluster, epid, fileid FROM ({CLASS_MANIFEST_SQL}))
"""

REQUEST_FAILURE_SPLIT_SQL = f"""
SELECT cluster, epid, fileid, status <> 'ok' AS failed,
       CASE WHEN status <> 'ok' THEN status END AS error
FROM ({RESOLVE_URLS_SQL})
"""

CLASS_URL_LISTING_SQL = f"""
WITH q AS (SELECT stdclassid FROM class_pics WHERE stdclassid = 1049
           GROUP BY stdclassid HAVING count(*) > 1000 ORDER BY stdclassid LIMIT 10),
m AS (SELECT p.stdclassid, p.epid, p.fileid, a.cluster
      FROM class_pics p JOIN q ON p.stdclassid = q.stdclassid
      JOIN accounts a ON p.epid = a.id AND a.delflag = 0 AND a.cluster IS NOT NULL
           AND a.cluster <> 'a14'),
r AS ({resolve_sql("SELECT * FROM m")})
SELECT m.stdclassid, m.epid, m.fileid, m.cluster, coalesce(r.status, 'bad_input') AS status, r.url
FROM m LEFT JOIN r ON m.cluster = r.cluster AND m.epid = r.epid AND m.fileid = r.fileid
"""


def class_export_sql(manifest_sql: str) -> str:
    """SQL of a class export's outcome rows (files are not part of it)."""
    return f"""
WITH m AS (SELECT *, row_number() OVER () AS rid FROM ({manifest_sql})),
r AS ({resolve_sql("SELECT * FROM m")}),
s AS (
  SELECT m.*, r.status AS rs, r.url AS ru, e.rel_path IS NOT NULL AS present,
         b.url IS NOT NULL AS has_blob, octet_length(b.content) AS blen,
         CASE WHEN m.fileid IS NULL OR m.fileid = '' OR m.fileid LIKE '%/%' OR m.fileid LIKE '%..%'
                THEN 'bad_input'
              WHEN e.rel_path IS NOT NULL THEN 'exists'
              WHEN r.status <> 'ok' THEN r.status
              WHEN NOT starts_with(r.url, 'http') THEN 'not_http'
              WHEN b.url IS NULL THEN 'network_error' ELSE 'ok' END AS pre
  FROM m
  LEFT JOIN r ON m.cluster = r.cluster AND m.epid = r.epid AND m.fileid = r.fileid
  LEFT JOIN existing_files e ON m.rel_path = e.rel_path
  LEFT JOIN blobs b ON r.url = b.url),
w AS (SELECT *, CASE WHEN pre = 'ok' AND row_number() OVER (
                   PARTITION BY rel_path, pre = 'ok' ORDER BY ru, rid) > 1 THEN 'exists' ELSE pre END AS status
      FROM s)
SELECT stdclassid, epid, fileid, cluster, rel_path,
       CASE WHEN status IN ('bad_input', 'exists') THEN NULL ELSE ru END AS url,
       status, CASE WHEN status = 'ok' THEN CAST(blen AS BIGINT) END AS n_bytes
FROM w
"""


CLASS_DATASET_EXPORT_SQL = class_export_sql(CLASS_MANIFEST_SQL)

CLASS_RANGE_DATASET_EXPORT_SQL = class_export_sql(
    "SELECT stdclassid, epid, fileid, cluster, rel_path FROM (" + CLASS_RANGE_MANIFEST_SQL + ")")

EXPORT_RUN_SUMMARY_SQL = f"""
SELECT stdclassid, status, count(*) AS n_rows, CAST(coalesce(sum(n_bytes), 0) AS BIGINT) AS n_bytes
FROM ({CLASS_DATASET_EXPORT_SQL}) GROUP BY stdclassid, status
"""
