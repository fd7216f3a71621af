"""Detection datasets: label confident detections, rank them per class, export images.

A detection's first product (``Products[0]`` of the detector's JSON) is matched
against the labelling rules: the product name must equal the rule's product and
the rule's regex must occur in the product's parents path.  Confident labelled
detections are ranked within each label class, the best 4999 per class form the
manifest, and the export writes ``cid/stem.jpg`` files.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from picforge.functions.detections import (
    confidence_value, field_text, file_stem, first_product, is_object, object_url,
)
from picforge.functions.paths import DEFAULT_OBJECT_BASE, label_path
from picforge.functions.regex import java_pattern, pattern_is_valid
from picforge.operators.files import list_files, write_files
from picforge.operators.ranking import number_within_groups, top_per_group
from picforge.plans.exports import export, run_paths, summarized
from picforge.session import apply_job_settings, broadcast_if_small, materialize, small_side, spread
from picforge.sources.tables import read_table

CONFIDENCE_THRESHOLD = 90
TOP_K = 4999
TASK_CAP = 20


def _rank_order() -> list:
    """Confidence descending, then object key (nulls last), then the raw output."""
    return [F.col("confidence").desc(), F.col("object_key").asc_nulls_last(),
            F.col("respond").asc_nulls_first()]


# ---------------------------------------------------------------- builders

def first_products(detections: DataFrame) -> DataFrame:
    """Detections with a first product: ``object_key, respond, name, parents, confidence_text``.

    ``detections`` is the table as read from files; it is spread over all
    cores first when it arrives in few partitions (see ``session.spread``).
    """
    # A generator yields the first product only when it is an object, so the
    # parse runs once per row, after the rows are spread (a filter would be
    # pushed below the repartition and parse again).
    kept = F.filter(F.array(first_product(F.col("respond"))), is_object)
    parsed = spread(detections).select("object_key", "respond", F.explode(kept).alias("_first"))
    first = F.col("_first")
    return parsed.select(
        "object_key", "respond",
        field_text(first, "Name").alias("name"),
        field_text(first, "Parents").alias("parents"),
        field_text(first, "Confidence").alias("confidence_text"),
    )


def usable_rules(rules: DataFrame) -> DataFrame:
    """Rules that can label anything: product and pattern present, pattern valid."""
    return rules.where(
        F.col("product").isNotNull() & F.col("class_name").isNotNull()
        & F.coalesce(pattern_is_valid(F.col("class_name")), F.lit(False))
    ).select("cid", "product", "class_name", java_pattern(F.col("class_name")).alias("pattern"))


def label(detections: DataFrame, rules: DataFrame) -> DataFrame:
    """Every (detection, rule) pair whose name equals the product and whose pattern matches.

    The rule table is a small dimension: it is broadcast after a row count, so
    the heavily skewed product names never become shuffle keys.
    """
    fp = first_products(detections).withColumn("confidence", confidence_value(F.col("confidence_text")))
    good = broadcast_if_small(usable_rules(rules))
    pairs = fp.join(good, (fp["name"] == good["product"])
                    & F.regexp_like(fp["parents"], good["pattern"]), "inner")
    return pairs.select("object_key", "respond", "cid", good["product"].alias("product"),
                        "parents", "confidence")


def confident_labels(detections: DataFrame, rules: DataFrame,
                     threshold: int = CONFIDENCE_THRESHOLD) -> DataFrame:
    return label(detections, rules).where(F.col("confidence") > threshold)


def manifest(detections: DataFrame, rules: DataFrame, k: int | None = TOP_K,
             threshold: int = CONFIDENCE_THRESHOLD) -> DataFrame:
    """Ranked labelled detections with ``seq``, ``stem`` and ``rel_path`` (``k=None`` keeps all)."""
    labelled = confident_labels(detections, rules, threshold)
    if k is None:
        # Numbering first measures the groups; written rows are not parsed again for that.
        ranked = number_within_groups(materialize(labelled, "labelled"), "cid", _rank_order())
    else:
        ranked = top_per_group(labelled, "cid", _rank_order(), k)
    stem = file_stem(F.col("object_key"))
    return ranked.withColumn("stem", stem).withColumn(
        "rel_path", label_path(F.col("cid"), F.col("stem")))


def bad_detection_input() -> Column:
    """A detection without an object key or a file name in it."""
    return F.col("object_key").isNull() | (F.col("stem") == "")


# ---------------------------------------------------------------- jobs

def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    apply_job_settings(spark)
    return read_table(spark, tables_dir, "detections"), read_table(spark, tables_dir, "product_class")


def first_product_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, parents and confidence text of each detection's first product."""
    det = read_table(spark, tables_dir, "detections")
    return first_products(det).select("object_key", "name", "parents", "confidence_text")


def confidence_decimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first product's confidence as a decimal (null unless a plain decimal)."""
    fp = first_product_fields(spark, tables_dir)
    return fp.select("object_key", "confidence_text",
                     confidence_value(F.col("confidence_text")).alias("confidence"))


def confident_detections(spark: SparkSession, tables_dir: str,
                         threshold: int = CONFIDENCE_THRESHOLD) -> DataFrame:
    """Detections whose first product has confidence above the threshold."""
    det = read_table(spark, tables_dir, "detections")
    fp = first_products(det).withColumn("confidence", confidence_value(F.col("confidence_text")))
    return fp.where(F.col("confidence") > threshold).select(
        "object_key", F.col("name").alias("product"), "parents", "confidence")


def rule_regex_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each detection against every rule for its product name, with the match result."""
    det, rules = _tables(spark, tables_dir)
    # Patterns are checked and rewritten once per rule; an invalid one is null and matches null.
    r = broadcast_if_small(rules.where(F.col("product").isNotNull()).select(
        "cid", "product", "class_name",
        F.when(pattern_is_valid(F.col("class_name")), java_pattern(F.col("class_name"))).alias("_pattern")))
    fp = first_products(det)
    pairs = fp.join(r, fp["name"] == r["product"], "inner")
    return pairs.select("object_key", "cid", "parents", "class_name",
                        F.regexp_like("parents", "_pattern").alias("matches"))


def label_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections with every rule that labels their first product."""
    det, rules = _tables(spark, tables_dir)
    return label(det, rules).select("object_key", "cid", "product", "parents", "confidence")


def detection_manifest(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Top-k confident labelled detections per label class, with target paths."""
    det, rules = _tables(spark, tables_dir)
    return manifest(det, rules, k).select(
        "cid", "seq", "object_key", "product", "parents", "confidence", "stem", "rel_path")


def rank_detections_in_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every confident labelled detection numbered within its class, without a cut."""
    det, rules = _tables(spark, tables_dir)
    return manifest(det, rules, None).select("cid", "seq", "object_key", "confidence")


def top_detections_per_class(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The k most confident labelled detections per class."""
    det, rules = _tables(spark, tables_dir)
    return manifest(det, rules, k).select("cid", "seq", "object_key", "confidence")


def capped_detection_tasks(spark: SparkSession, tables_dir: str, n: int = TASK_CAP) -> DataFrame:
    """The first ``n`` manifest rows in (cid, seq) order: a per-run cap on downloads."""
    m = detection_manifest(spark, tables_dir)
    return m.orderBy("cid", "seq").limit(n).select("cid", "seq", "object_key", "rel_path")


def file_stems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File-name stem of every object key."""
    det = read_table(spark, tables_dir, "detections")
    return det.select("object_key", file_stem(F.col("object_key")).alias("stem"))


def object_urls(spark: SparkSession, tables_dir: str, base: str = DEFAULT_OBJECT_BASE) -> DataFrame:
    """Object-store URL of every detected image."""
    det = read_table(spark, tables_dir, "detections")
    return det.select("object_key", object_url(F.col("object_key"), base).alias("url"))


def fetch_object_bytes(spark: SparkSession, tables_dir: str,
                       base: str = DEFAULT_OBJECT_BASE) -> DataFrame:
    """Size and MD5 of the stored bytes of each distinct detection object URL.

    When the request set is small enough to broadcast, blobs are matched
    where they are read and only matched ones are digested; otherwise sizes
    and digests are computed where blobs are read.  Either way only sizes and
    digests cross the shuffle, never the bytes.
    """
    det = read_table(spark, tables_dir, "detections")
    blobs = read_table(spark, tables_dir, "blobs")
    urls = det.select(object_url(F.col("object_key"), base).alias("url")).where(
        F.col("url").isNotNull()).distinct()
    wanted, small = small_side(urls.select(F.col("url").alias("_u")))
    if small:
        # Blobs stream past the broadcast requests; only matched ones are digested.
        found = blobs.join(wanted, blobs["url"] == wanted["_u"], "inner")
    else:
        found = blobs.withColumn("_u", F.col("url"))
    meta = found.select("_u", F.octet_length("content").cast("long").alias("_n"),
                        F.md5("content").alias("_md5"))
    joined = urls.join(meta, urls["url"] == meta["_u"], "left")
    return joined.select(
        "url", F.when(F.col("_u").isNotNull(), F.lit("ok")).otherwise(F.lit("network_error"))
        .alias("status"), F.col("_n").alias("n_bytes"), F.col("_md5").alias("md5"))


def write_label_files(spark: SparkSession, tables_dir: str, base: str = DEFAULT_OBJECT_BASE,
                      root: str | None = None) -> DataFrame:
    """Write manifest images into ``root/cid/stem.jpg`` and list what was written.

    Of the rows sharing a path and having bytes in the store, the first in
    (cid, seq) order is written.  The listing is read back from the folder.
    """
    det, rules = _tables(spark, tables_dir)
    blobs = read_table(spark, tables_dir, "blobs")
    if root is None:
        root, _ = run_paths(spark, "label-files")
    m = manifest(det, rules).where(F.col("rel_path").isNotNull()).withColumn(
        "url", object_url(F.col("object_key"), base))
    keys = blobs.select(F.col("url").alias("_u"))
    m = m.join(keys, m["url"] == keys["_u"], "left_semi")
    first = m.groupBy("rel_path").agg(F.min(F.struct("cid", "seq", "url")).alias("_f"))
    first = first.select(F.monotonically_increasing_id().alias("row_id"), "rel_path",
                         F.col("_f.url").alias("_write_url"))
    first = broadcast_if_small(first)
    rows = first.join(blobs, first["_write_url"] == blobs["url"], "inner")
    failed = write_files(rows, root).where(F.col("write_status") != "ok").count()
    if failed:
        warnings.warn(f"{failed} files could not be written under {root}", stacklevel=2)
    return list_files(spark, root)


def detection_dataset_export(spark: SparkSession, tables_dir: str, limit: int | None = TASK_CAP,
                             base: str = DEFAULT_OBJECT_BASE, root: str | None = None,
                             transport=None) -> DataFrame:
    """Export the best detections per class as ``cid/stem.jpg``, skipping existing files.

    ``limit`` keeps the first rows in (cid, seq) order (None keeps all).  With
    ``root`` the files go there and files already under it count as present.
    Bytes come from ``blobs``, or from ``transport(url)`` on executors when given.
    """
    det, rules = _tables(spark, tables_dir)
    m = manifest(det, rules)
    if limit is not None:
        m = m.orderBy("cid", "seq").limit(limit)
    m = m.select("cid", "seq", "object_key", "rel_path", "stem")
    fresh_root, outcomes = run_paths(spark, "detection-export")
    url = object_url(F.col("object_key"), base)
    existing = read_table(spark, tables_dir, "existing_files")
    out = export(m, bad_input=bad_detection_input(), existing=existing,
                 blobs=None if transport else read_table(spark, tables_dir, "blobs"),
                 root=root or fresh_root, outcomes_path=outcomes, transport=transport,
                 url=url, winner_order=["_url", "cid", "seq"], require_http=False)
    return out.select("cid", "seq", "object_key", "rel_path", "url", "status", "n_bytes")


def detection_export_run_summary(spark: SparkSession, tables_dir: str,
                                 exported: DataFrame | None = None) -> DataFrame:
    """Outcomes of the full detection export (no per-run cap) per label class and status,
    with bytes written: how much of each class's top-k set is on disk or failing.

    ``exported`` is what a finished export returned; without it one is run.
    """
    return summarized(detection_dataset_export(spark, tables_dir, limit=None) if exported is None else exported, "cid")


def detections_ingest_validated(spark: SparkSession, tables_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Validate raw detections: clean rows and a quarantine with a reason.

    Writes one table partitioned by ``valid`` under ``out_dir`` (clean rows in
    ``valid=true``, quarantined rows with their reason in ``valid=false``) and
    returns one validation row per input row.
    """
    from picforge.operators.validation import validate_detections
    from picforge.session import new_run_dir
    det = read_table(spark, tables_dir, "detections")
    checked = validate_detections(det)
    target = (out_dir or new_run_dir(spark, "detections-ingest")) + "/detections"
    # One job writes both outputs: valid=true holds the clean detections,
    # valid=false the quarantine with its reasons.
    checked.write.mode("errorifexists").partitionBy("valid").parquet(target)
    written = spark.read.parquet(target)
    return written.select("object_key", F.col("valid").cast("boolean").alias("valid"), "reason",
                          "n_products")


def product_rule_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelling rule with its problem, if any, and how many detections it labels."""
    det, rules = _tables(spark, tables_dir)
    valid = pattern_is_valid(F.col("class_name"))
    problem = (
        F.when(F.col("product").isNull(), F.lit("null_product"))
        .when(F.col("class_name").isNull(), F.lit("null_pattern"))
        .when(~valid, F.lit("invalid_pattern"))
        .when(F.col("class_name") == "", F.lit("matches_everything"))
    )
    checked = rules.withColumn("problem", problem)
    usable = broadcast_if_small(checked.where(
        F.col("problem").isNull() | (F.col("problem") == "matches_everything")).select(
        F.col("cid").alias("_cid"), F.col("product").alias("_product"),
        java_pattern(F.col("class_name")).alias("_pattern")))
    fp = first_products(det)
    hits = fp.join(usable, (fp["name"] == usable["_product"])
                   & F.regexp_like(fp["parents"], usable["_pattern"]), "inner")
    counts = hits.groupBy("_cid").agg(F.count(F.lit(1)).alias("n_labelled"))
    out = checked.join(counts, checked["cid"] == counts["_cid"], "left")
    return out.select("cid", "product", "class_name", "problem",
                      F.coalesce(F.col("n_labelled"), F.lit(0)).cast("long").alias("n_labelled"))


def detection_label_coverage(spark: SparkSession, tables_dir: str,
                             threshold: int = CONFIDENCE_THRESHOLD) -> DataFrame:
    """Per product name: detections, confident ones, labelled ones and labels given.

    The patterns of each product are broadcast as one array, so a detection
    counts its labels where it is read and only counts are shuffled.
    """
    det, rules = _tables(spark, tables_dir)
    patterns = broadcast_if_small(usable_rules(rules).where(F.col("cid").isNotNull()).groupBy(
        "product").agg(F.collect_list("pattern").alias("patterns")))
    fp = first_products(det).select(
        "name", "parents", (confidence_value(F.col("confidence_text")) > threshold).alias("_confident"))
    found = F.size(F.filter("patterns", lambda p: F.regexp_like(F.col("parents"), p)))
    labels = F.when(F.col("_confident") & F.col("patterns").isNotNull(), found).otherwise(0)
    counted = fp.join(patterns, fp["name"] == patterns["product"], "left").select(
        "name", "_confident", labels.alias("_labels"))
    return counted.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_detections"),
        F.count_if(F.col("_confident")).alias("n_confident"),
        F.count_if(F.col("_labels") > 0).alias("n_labelled"),
        F.coalesce(F.sum("_labels"), F.lit(0)).cast("long").alias("n_labels"),
    )


# ---------------------------------------------------------------- SQL restatements (DuckDB)

FIRST_PRODUCT_FIELDS_SQL = """
WITH d AS (
  SELECT object_key,
         CASE WHEN json_valid(respond) THEN
           CASE json_type(respond, '$.Products')
             WHEN 'ARRAY' THEN json_extract(respond, '$.Products')
             WHEN 'VARCHAR' THEN CASE WHEN json_valid(json_extract_string(respond, '$.Products'))
                                      THEN CAST(json_extract_string(respond, '$.Products') AS JSON) END
           END
         END AS arr
  FROM detections)
SELECT object_key, json_extract_string(arr, '$[0].Name') AS name,
       json_extract_string(arr, '$[0].Parents') AS parents,
       json_extract_string(arr, '$[0].Confidence') AS confidence_text
FROM d WHERE json_type(arr) = 'ARRAY' AND json_type(arr, '$[0]') = 'OBJECT'
"""

CONFIDENCE_DECIMAL_SQL = f"""
SELECT object_key, confidence_text,
       CASE WHEN regexp_full_match(confidence_text, '[+-]?[0-9]+(\\.[0-9]+)?')
            THEN TRY_CAST(confidence_text AS DECIMAL(38,18)) END AS confidence
FROM ({FIRST_PRODUCT_FIELDS_SQL})
"""

CONFIDENT_DETECTIONS_SQL = f"""
SELECT object_key, product, parents, confidence FROM (
  SELECT object_key, name AS product, parents,
         CASE WHEN regexp_full_match(confidence_text, '[+-]?[0-9]+(\\.[0-9]+)?')
              THEN TRY_CAST(confidence_text AS DECIMAL(38,18)) END AS confidence
  FROM ({FIRST_PRODUCT_FIELDS_SQL}))
WHERE confidence > 90
"""

FILE_STEMS_SQL = """
SELECT object_key, split_part(regexp_extract(object_key, '([^/]*)$', 1), '.', 1) AS stem FROM detections
"""

OBJECT_URLS_SQL = """
SELECT object_key, 'https://objects.example.test/' || object_key AS url FROM detections
"""

FETCH_OBJECT_BYTES_SQL = """
SELECT u.url, CASE WHEN b.url IS NULL THEN 'network_error' ELSE 'ok' END AS status,
       CAST(octet_length(b.content) AS BIGINT) AS n_bytes, md5(b.content) AS md5
FROM (SELECT DISTINCT 'https://objects.example.test/' || object_key AS url
      FROM detections WHERE object_key IS NOT NULL) u
LEFT JOIN blobs b ON u.url = b.url
"""
