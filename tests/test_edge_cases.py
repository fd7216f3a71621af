"""Edge cases of the selection rules, on small tables made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F
from picforge.plans import classes, detections

ACCOUNTS = "id long, delflag int, cluster string"
PICS = "epid long, fileid string, stdclassid long"


def _accounts(spark):
    return spark.createDataFrame(
        [(1, 0, "a1"), (2, 1, "a1"), (3, 0, None), (4, 0, "a14"), (5, 0, "a14 "), (6, None, "a2")],
        ACCOUNTS)


def test_class_threshold_is_strict_and_counts_before_the_account_join(spark):
    rows = [(1, f"x{i}", 1900) for i in range(1000)]                 # exactly 1000: dropped
    rows += [(1, "keep", 1901)] + [(2, f"d{i}", 1901) for i in range(1000)]   # 1001, 1000 deleted
    pics = spark.createDataFrame(rows, PICS)
    m = classes.manifest(pics, _accounts(spark), lo=1840, more_than=1000)
    assert [(r.stdclassid, r.fileid, r.rel_path) for r in m.collect()] == [(1901, "keep", "1901/keep.jpg")]


def test_cluster_exclusion_is_exact_and_drops_null(spark):
    rows = [(e, f"f{e}", 1950) for e in (1, 3, 4, 5, 6)] * 300
    pics = spark.createDataFrame(rows, PICS)
    m = classes.manifest(pics, _accounts(spark), lo=1840, more_than=1000)
    assert sorted({(r.epid, r.cluster) for r in m.collect()}) == [(1, "a1"), (5, "a14 ")]
    plain = classes.manifest(pics, _accounts(spark), lo=1840, more_than=1000, exclude=None)
    assert sorted({(r.epid, r.cluster) for r in plain.collect()}) == [(1, "a1"), (3, None), (4, "a14"),
                                                                      (5, "a14 ")]


def test_range_bounds_are_exclusive(spark):
    rows = [(1, f"f{c}-{i}", c) for c in (1090, 1091, 1889, 1890) for i in range(2)]
    pics = spark.createDataFrame(rows, PICS)
    got = classes.positioned_classes(pics, 1090, 1890, more_than=1).collect()
    assert [(r.stdclassid, r.pos) for r in got] == [(1889, 1), (1091, 2)]


def _detections(spark, rows):
    return spark.createDataFrame(rows, "object_key string, respond string")


def test_confidence_threshold_and_first_product_only(spark):
    def det(key, conf, name="dress"):
        return (key, '{"Products":[{"Name":"%s","Parents":"women/x","Confidence":%s},'
                     '{"Name":"dress","Parents":"women/x","Confidence":100}]}' % (name, conf))
    rows = [det("a/90.jpg", "90"), det("a/91.jpg", "91"), det("a/95.jpg", "95.5"),
            det("a/q.jpg", '"96"'), det("a/hat.jpg", "99", name="hat"),
            ("a/s.v2.png", '{"Products":"[{\\"Name\\":\\"dress\\",\\"Parents\\":\\"women\\",'
                           '\\"Confidence\\":97}]"}'),
            ("c.jpg", '{"Products":[{"Name":"dress","Parents":"women","Confidence":98}]}'),
            ("bad.jpg", "{'Products': []}")]
    rules = spark.createDataFrame([(1, "dress", "women"), (2, "dress", "(women"), (3, "dress", None)],
                                  "cid long, product string, class_name string")
    m = detections.manifest(_detections(spark, rows), rules).collect()
    got = sorted((r.object_key, str(r.confidence.normalize()), r.rel_path) for r in m)
    assert got == [("a/91.jpg", "91", "1/91.jpg"), ("a/95.jpg", "95.5", "1/95.jpg"),
                   ("a/q.jpg", "96", "1/q.jpg"), ("a/s.v2.png", "97", "1/s.jpg"),
                   ("c.jpg", "98", "1/c.jpg")]
    assert [r.seq for r in sorted(m, key=lambda r: r.seq)] == [1, 2, 3, 4, 5]


def test_label_paths_for_keys(spark):
    df = spark.createDataFrame([("a/b/c.v2.png",), ("c.jpg",), ("x",)], "k string")
    from picforge.functions.detections import file_stem
    from picforge.functions.paths import label_path
    got = [r[0] for r in df.select(label_path(F.lit(7), file_stem(F.col("k")))).collect()]
    assert got == ["7/c.jpg", "7/c.jpg", "7/x.jpg"]


def test_many_identical_pictures_are_one_valid_row_and_repeats(spark):
    from picforge.operators.validation import REPEAT_CHUNK, validate_pictures
    n = 2 * REPEAT_CHUNK + 1
    pics = spark.range(n).selectExpr("7L AS epid", "'f' AS fileid", "1L AS stdclassid").unionByName(
        spark.createDataFrame([(None, "g", 2), (None, "g", 2), (8, "", 2)],
                              "epid long, fileid string, stdclassid long"))
    got = {(r["epid"], r["reason"]): r["count"]
           for r in validate_pictures(pics).groupBy("epid", "reason").count().collect()}
    assert got == {(7, None): 1, (7, "repeat"): n - 1, (None, "null_epid"): 2, (8, "unsafe_fileid"): 1}
