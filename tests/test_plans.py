"""Physical plans keep the shape the jobs are designed for."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from picforge import session
from picforge.operators import selection
from picforge.plans import classes, detections

PYTHON_STAGES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "PythonUDF", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_detection_manifest_limits_per_class_before_the_shuffle(spark, tables):
    plan = plan_of(detections.detection_manifest(spark, tables))
    partial = plan.index("row_number(), 4999, Partial")
    final = plan.index("row_number(), 4999, Final")
    assert "BroadcastHashJoin" in plan
    first = next(line for line in plan[partial:final].splitlines() if "hashpartitioning(cid" in line)
    assert "_part" in first          # parts of a class are cut before the class is ranked
    assert not any(stage in plan for stage in PYTHON_STAGES)


@pytest.mark.parametrize("job", [classes.class_manifest, classes.class_range_manifest,
                                 classes.resolve_urls,
                                 ])
def test_manifests_run_in_the_jvm(spark, tables, job):
    plan = plan_of(job(spark, tables))
    assert not any(stage in plan for stage in PYTHON_STAGES)
    assert "BroadcastHashJoin" in plan


def test_class_range_reaches_the_scan(spark, tables):
    plan = plan_of(classes.class_range_manifest(spark, tables))
    assert "GreaterThan(stdclassid,1090), LessThan(stdclassid,1890)" in plan
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema: struct<epid")]
    assert scans and all("stdclassid" in s and "fileid" in s for s in scans)


def test_group_sizes_aggregate_partially(spark, tables):
    plan = plan_of(classes.class_group_sizes(spark, tables))
    assert "partial_count" in plan


def test_object_bytes_never_shuffle_content(spark, tables):
    lines = plan_of(detections.fetch_object_bytes(spark, tables)).splitlines()
    shuffles = [i for i, line in enumerate(lines)
                if line.startswith("(") and line.endswith(" Exchange")]
    assert shuffles
    for i in shuffles:
        assert lines[i + 1].startswith("Input") and "content" not in lines[i + 1], lines[i + 1]


@pytest.mark.parametrize("job, heavy", [(detections.detection_label_coverage, "respond"),
                                        (detections.rule_regex_match, "respond"),
                                        ])
def test_raw_text_is_not_shuffled_for_counts(spark, tables, job, heavy):
    lines = plan_of(job(spark, tables)).splitlines()
    for i, line in enumerate(lines):
        if line.startswith("(") and line.endswith(" Exchange") and "RoundRobin" not in lines[i + 2]:
            assert heavy not in lines[i + 1], lines[i + 1]


def test_lookup_can_split_hot_keys_and_spreads_null_ones(spark, monkeypatch):
    monkeypatch.setattr(selection, "broadcast_if_small", session.materialize)
    rows = spark.range(4000).select("id", F.when(F.col("id") % 4 == 0, F.col("id") % 7).alias("k"))
    side = spark.range(5).select(F.col("id").alias("k2"), (F.col("id") * 10).alias("v"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = selection.lookup(rows, side, {"k": "k2"})
        assert "Aggregate" not in plan_of(found)      # both sides are plain shuffles
        assert found.columns == ["id", "k", "v"]
        got = {r["id"]: r["v"] for r in found.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(got) == 4000
    assert all(v == (i % 7 * 10 if i % 4 == 0 and i % 7 < 5 else None) for i, v in got.items())
