"""Detection jobs against a row-by-row Python restatement of their rules."""

import os
from collections import Counter

import pytest

from picforge.plans import detections
from tests import brute
from tests.compare import _norm, diff, rows_of

SCALES = os.environ.get("TEST_SCALES", "sf0.01,odd").split(",")


def counter(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(params=SCALES)
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_label_detections(spark, tables):
    want = counter((k, cid, prod, par, conf) for k, _, cid, prod, par, conf in brute.labels(tables))
    got = rows_of(detections.label_detections(spark, tables))
    assert got == want, diff(got, want)


def test_rank_without_cut(spark, tables):
    want = counter((cid, seq, key, conf) for cid, seq, key, conf, *_ in brute.ranked(tables))
    got = rows_of(detections.rank_detections_in_class(spark, tables))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("k", [1, 3, 100, 4999])
def test_top_per_class(spark, tables, k):
    want = counter((cid, seq, key, conf) for cid, seq, key, conf, *_ in brute.ranked(tables)
                   if seq <= k)
    got = rows_of(detections.top_detections_per_class(spark, tables, k=k))
    assert got == want, diff(got, want)


def test_manifest_paths(spark, tables):
    want = counter(
        (cid, seq, key, prod, par, conf, brute.stem(key),
         None if key is None else f"{cid}/{brute.stem(key)}.jpg")
        for cid, seq, key, conf, _, par, prod in brute.ranked(tables) if seq <= 4999)
    got = rows_of(detections.detection_manifest(spark, tables))
    assert got == want, diff(got, want)


def test_capped_tasks_are_first_in_cid_seq_order(spark, tables):
    full = sorted((cid, seq) for cid, seq, *_ in brute.ranked(tables))
    got = [(r.cid, r.seq) for r in detections.capped_detection_tasks(spark, tables).collect()]
    assert sorted(got) == full[:20]


def test_rule_regex_match(spark, tables):
    rules = brute.table(tables, "product_class")
    want = Counter()
    for d in brute.table(tables, "detections"):
        fp = brute.first_product(d["respond"])
        if fp is None:
            continue
        for r in rules:
            if r["product"] is None or r["product"] != fp[0]:
                continue
            rx = brute.compiled(r["class_name"])
            match = None if (fp[1] is None or rx is None) else bool(rx.search(fp[1]))
            want[(d["object_key"], r["cid"], fp[1], r["class_name"], match)] += 1
    got = rows_of(detections.rule_regex_match(spark, tables))
    assert got == want, diff(got, want)


def test_label_coverage(spark, tables):
    per = {}
    rules = [(r["product"], brute.compiled(r["class_name"])) for r in brute.table(tables, "product_class")
             if r["product"] is not None and r["class_name"] is not None]
    for d in brute.table(tables, "detections"):
        fp = brute.first_product(d["respond"])
        if fp is None:
            continue
        conf = brute.confidence(fp[2])
        ok = conf is not None and conf > 90
        n = sum(1 for prod, rx in rules if ok and rx is not None and prod == fp[0]
                and fp[1] is not None and rx.search(fp[1]))
        row = per.setdefault(fp[0], [0, 0, 0, 0])
        row[0] += 1
        row[1] += ok
        row[2] += n > 0
        row[3] += n
    want = counter((name, *v) for name, v in per.items())
    got = rows_of(detections.detection_label_coverage(spark, tables))
    assert got == want, diff(got, want)


def test_ingest_validation(spark, tables):
    want = Counter()
    for d in brute.table(tables, "detections"):
        reason, n = None, None
        if d["object_key"] is None:
            reason = "null_key"
        elif d["respond"] is None:
            reason = "null_respond"
        else:
            try:
                doc = brute.json.loads(d["respond"])
            except ValueError:
                doc, reason = None, "bad_json"
            if reason is None:
                prods = doc.get("Products") if isinstance(doc, dict) else None
                if isinstance(prods, str):
                    try:
                        prods = brute.json.loads(prods)
                    except ValueError:
                        prods = None
                if isinstance(prods, list):
                    n = len(prods)
                else:
                    reason = "no_products"
        want[(d["object_key"], reason is None, reason, n)] += 1
    got = rows_of(detections.detections_ingest_validated(spark, tables))
    assert got == want, diff(got, want)


def test_product_rule_validation(spark, tables):
    fps = [brute.first_product(d["respond"]) for d in brute.table(tables, "detections")]
    fps = [fp for fp in fps if fp is not None]
    want = Counter()
    for r in brute.table(tables, "product_class"):
        rx = brute.compiled(r["class_name"])
        if r["product"] is None:
            problem = "null_product"
        elif r["class_name"] is None:
            problem = "null_pattern"
        elif rx is None:
            problem = "invalid_pattern"
        elif r["class_name"] == "":
            problem = "matches_everything"
        else:
            problem = None
        n = 0
        if problem in (None, "matches_everything"):
            n = sum(1 for name, parents, _ in fps
                    if name == r["product"] and parents is not None and rx.search(parents))
        want[(r["cid"], r["product"], r["class_name"], problem, n)] += 1
    got = rows_of(detections.product_rule_validation(spark, tables))
    assert got == want, diff(got, want)
