"""Resolving through a transport on executors: failures become rows."""

from picforge.operators.resolve import fetch_replies, resolve, split_failures


def fake_transport(url: str) -> str:
    # Made-up replies for the test; no network is used.
    if "fileId=boom" in url:
        raise OSError("connection reset")
    if "fileId=half" in url:
        return '{"data":{"url":['
    return '{"code":0,"data":{"url":["https://img.example.test/' + url.rsplit("=", 1)[1] + '.jpg"]}}'


def test_fetch_then_resolve(spark):
    req = spark.createDataFrame(
        [("a3", 1, "f1"), ("a3", 1, "f1"), ("a3", 2, "boom"), ("a3", 3, "half"), (None, 4, "f4"),
         ("a 7", 5, "x y")],
        "cluster string, epid long, fileid string")
    replies = fetch_replies(req, fake_transport, partitions=2, pause_every=1, pause_s=0.0)
    got = {(r.cluster, r.epid, r.fileid): (r.status, r.url)
           for r in split_failures(resolve(req, replies)).collect()}
    assert got == {
        ("a3", 1, "f1"): ("ok", "https://img.example.test/f1.jpg"),
        ("a3", 2, "boom"): ("network_error", None),
        ("a3", 3, "half"): ("bad_payload", None),
        (None, 4, "f4"): ("bad_input", None),
        ("a 7", 5, "x y"): ("ok", "https://img.example.test/x%20y.jpg"),
    }
