"""Results that must not depend on partitioning, skew or approximation."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from picforge.operators.ranking import number_within_groups, spread_numbering, top_per_group
from picforge.plans import classes, detections
from picforge.sources.tables import read_table
from tests import brute
from tests.compare import rows_of


def _skewed(spark):
    # Made-up rows: one hot group holds most rows, with ties and nulls in the order column.
    rows = [("hot", i % 97 if i % 11 else None, f"k{i % 500}") for i in range(6000)]
    rows += [(f"g{i % 40}", i % 7, f"k{i}") for i in range(800)] + [(None, 1, "n")] * 3
    return spark.createDataFrame(rows, "g string, v int, k string")


def _python_numbering(df):
    groups = {}
    for r in df.collect():
        groups.setdefault(r.g, []).append(r)
    out = Counter()
    for g, rs in groups.items():
        rs.sort(key=lambda r: (r.v is None, -(r.v or 0), r.k))
        for i, r in enumerate(rs, 1):
            out[(r.g, r.v, r.k, i)] += 1
    return out


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_numbering_is_partition_independent(spark, parts):
    df = _skewed(spark)
    order = [F.col("v").desc_nulls_last(), F.col("k").asc()]
    spread = spread_numbering(df, "g", order, partitions=parts).select("g", "v", "k", "seq")
    assert rows_of(spread) == _python_numbering(df)
    forced = number_within_groups(df, "g", order, partitions=parts, single_task_rows=100)
    assert rows_of(forced.select("g", "v", "k", "seq")) == _python_numbering(df)
    plain = number_within_groups(df, "g", order).select("g", "v", "k", "seq")
    assert rows_of(plain) == _python_numbering(df)


@pytest.mark.parametrize("k", [1, 50, 10_000])
def test_top_per_group(spark, k):
    df = _skewed(spark)
    got = top_per_group(df, "g", [F.col("v").desc_nulls_last(), F.col("k").asc()], k)
    want = Counter({key: n for key, n in _python_numbering(df).items() if key[3] <= k})
    assert rows_of(got.select("g", "v", "k", "seq")) == want


def test_approx_distinct_within_tolerance(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    est = {r.stdclassid: (r.n_rows, r.n_distinct_est)
           for r in classes.approx_distinct_pictures_per_class(spark, tables).collect()}
    exact = {}
    for r in brute.table(tables, "class_pics"):
        n, ids = exact.setdefault(r["stdclassid"], [0, set()])
        exact[r["stdclassid"]][0] += 1
        if r["fileid"] is not None:
            ids.add(r["fileid"])
    assert est.keys() == exact.keys()
    for cls, (n, ids) in exact.items():
        assert est[cls][0] == n
        assert abs(est[cls][1] - len(ids)) <= 0.05 * len(ids)


def test_detection_export_statuses(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    blobs = {b["url"]: b["content"] for b in brute.table(tables, "blobs")}
    existing = {r["rel_path"] for r in brute.table(tables, "existing_files")}
    rows = sorted((cid, seq, key) for cid, seq, key, *_ in brute.ranked(tables) if seq <= 4999)[:20]
    want, taken = Counter(), set()
    pre = []
    for cid, seq, key in rows:
        s = brute.stem(key)
        path = None if key is None else f"{cid}/{s}.jpg"
        url = None if key is None else "https://objects.example.test/" + key
        if key is None or s == "":
            status = "bad_input"
        elif path in existing:
            status = "exists"
        elif url not in blobs:
            status = "network_error"
        else:
            status = "ok"
        pre.append([cid, seq, key, path, url, status])
    for row in sorted(pre, key=lambda r: (r[4] or "", r[0], r[1])):
        if row[5] == "ok":
            if row[3] in taken:
                row[5] = "exists"
            taken.add(row[3])
    for cid, seq, key, path, url, status in pre:
        want[(cid, seq, key, path, url, status, len(blobs[url]) if status == "ok" else None)] += 1
    got = rows_of(detections.detection_dataset_export(spark, tables))
    assert got == want


def test_export_outcomes_do_not_depend_on_partitioning(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = rows_of(classes.class_range_dataset_export(spark, tables))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        thirteen = rows_of(classes.class_range_dataset_export(spark, tables))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert three == thirteen
