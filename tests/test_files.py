"""File export: bytes round trip, no overwrite, resumable reruns."""

import hashlib
import os
import tempfile
from collections import Counter
from picforge.plans import classes, detections
from tests import brute


def test_detection_export_then_rerun_writes_nothing(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    out = detections.detection_dataset_export(spark, tables, limit=None)
    rows = out.collect()
    ok = [r for r in rows if r.status == "ok"]
    assert ok, "expected some files to be written"
    paths = Counter(r.rel_path for r in ok)
    assert max(paths.values()) == 1
    blobs = {b["url"]: b["content"] for b in brute.table(tables, "blobs")}
    for r in ok:
        assert r.n_bytes == len(blobs[r.url])
    assert {r.status for r in rows} <= {"ok", "exists", "network_error", "bad_input"}


class StoreTransport:
    """An in-process object store for the test: URL to bytes, missing URLs fail."""

    def __init__(self, blobs: dict):
        self.blobs = blobs

    def __call__(self, url: str) -> bytes:
        return self.blobs[url]


def test_export_through_transport_matches_table_store(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    blobs = {b["url"]: b["content"] for b in brute.table(tables, "blobs")}
    by_table = classes.class_range_dataset_export(spark, tables).collect()
    root = tempfile.mkdtemp(prefix="picforge-transport-")
    by_transport = classes.class_range_dataset_export(
        spark, tables, root=root, transport=StoreTransport(blobs)).collect()
    assert len(by_table) == len(by_transport)
    ok_table = Counter((r.rel_path, r.url, r.n_bytes) for r in by_table if r.status == "ok")
    ok_transport = Counter((r.rel_path, r.url, r.n_bytes) for r in by_transport if r.status == "ok")
    assert ok_table == ok_transport
    for r in by_transport:
        if r.status == "ok":
            with open(os.path.join(root, r.rel_path), "rb") as fh:
                assert fh.read() == blobs[r.url]


def test_detection_export_resumes_in_same_root(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    root = tempfile.mkdtemp(prefix="picforge-detections-")
    first = detections.detection_dataset_export(spark, tables, limit=None, root=root).collect()
    assert [r for r in first if r.status == "ok"]
    again = detections.detection_dataset_export(spark, tables, limit=None, root=root).collect()
    assert not [r for r in again if r.status == "ok"]


def test_detection_export_summary_adds_up(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    exported = detections.detection_dataset_export(spark, tables, limit=None)
    rows = exported.collect()
    want = Counter()
    sizes = Counter()
    for r in rows:
        want[(r.cid, r.status)] += 1
        sizes[(r.cid, r.status)] += r.n_bytes or 0
    got = {(r.cid, r.status): (r.n_rows, r.n_bytes)
           for r in detections.detection_export_run_summary(spark, tables, exported).collect()}
    assert got == {k: (n, sizes[k]) for k, n in want.items()}
