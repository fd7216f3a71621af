"""Column expressions against plain-Python statements of the same rules."""

import datetime as dt
import re
import urllib.parse

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from picforge.functions.detections import confidence_value, file_stem
from picforge.functions.paths import compact_date, encode_query_value, resolver_url
from picforge.functions.replies import first_url, reply_guard
from tests.brute import stem

SETTINGS = settings(max_examples=5, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
texts = st.lists(st.one_of(st.none(), st.text(max_size=12)), min_size=1, max_size=200)


def _one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


@SETTINGS
@given(values=texts)
def test_encoding_matches_rfc3986(spark, values):
    df = _one_column(spark, values)
    got = [r[0] for r in df.select(encode_query_value(F.col("v"))).collect()]
    want = [None if v is None else urllib.parse.quote(v, safe="-_.~") for v in values]
    assert got == want


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.text(alphabet="ab/.x", max_size=10)), min_size=1,
                       max_size=200))
def test_file_stem(spark, values):
    df = _one_column(spark, values)
    assert [r[0] for r in df.select(file_stem(F.col("v"))).collect()] == [stem(v) for v in values]


def test_stem_examples(spark):
    df = _one_column(spark, ["a/b/c.v2.png", "c.jpg", "img/x", "a/.jpg", None, "x.tar.gz.jpg"])
    assert [r[0] for r in df.select(file_stem(F.col("v"))).collect()] == ["c", "c", "x", "", None, "x"]


def _py_time(text):
    if text is None:
        return None
    m = re.fullmatch(r"(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})", text.split(".", 1)[0])
    if not m:
        return None
    try:
        return dt.datetime(*map(int, m.groups()))
    except ValueError:
        return None


def test_confidence_text(spark):
    df = _one_column(spark, ["98", "95.5", "-3", "+4.25", "95.", ".5", "1e2", " 9", "abc", None])
    got = [r[0] for r in df.select(confidence_value(F.col("v"))).collect()]
    assert [None if g is None else str(g.normalize()) for g in got] == \
        ["98", "95.5", "-3", "4.25", None, None, None, None, None, None]


def test_compact_date(spark):
    df = spark.createDataFrame([(dt.date(1900, 1, 1),), (dt.date(2031, 12, 9),), (None,)], "d date")
    assert [r[0] for r in df.select(compact_date(F.col("d"))).collect()] == ["19000101", "20311209", None]


def test_reply_shapes(spark):
    # Replies below are made up for the test.
    u = "https://img.test/1.jpg"
    rows = [
        ('{"code":0,"data":{"url":["%s","w"]}}' % u, u),
        ('{"data":{"url":[{"z":"%s","a":"w"}]}}' % u, u),
        ('{"data":{"url":[["%s","w"]]}}' % u, u),
        ('{"data":{"url":{"z":["%s"],"a":["w"]}}}' % u, u),
        ('{"data":{"url":"%s"}}' % u, None),
        ('{"data":{"url":[]}}', None),
        ('{"data":{"url":{"a":"x"}}}', None),
        ('{"data":{"url":[1]}}', None),
        ("{'data':{'url':['%s']}}" % u, None),
        ('{"data":{"url":[', None),
        ('{"data":{"url":["/missing.png"]}}', "/missing.png"),
    ]
    df = spark.createDataFrame(rows, "b string, want string")
    got = [(r[0], r[1]) for r in df.select(first_url(F.col("b")), "want").collect()]
    assert all(g == w for g, w in got), got


def test_reply_guard(spark):
    df = _one_column(spark, ['{"data":{"url":[]}}', 'data url', 'xdata url', 'url data', None, "{}"])
    assert [r[0] for r in df.select(reply_guard(F.col("v"))).collect()] == \
        [True, False, True, False, False, False]


def test_resolver_url(spark):
    df = spark.createDataFrame([("a 1", 5, "f/x~"), (None, 1, "f")], "c string, e long, f string")
    got = [r[0] for r in df.select(resolver_url(F.col("c"), F.col("e"), F.col("f"), "https://r.test/i")).collect()]
    assert got == ["https://r.test/i?_cid=a%201&epid=5&fileId=f%2Fx~", None]
