"""The file sink as a Spark data source, and stored bytes that stay where they are."""

import io
import os
from contextlib import redirect_stdout

import pytest

from picforge.plans import classes
from picforge.sources.labelled_files import LabelledFiles
from picforge.sources.tables import read_table


def saved(root):
    return {os.path.relpath(os.path.join(d, n), root): open(os.path.join(d, n), "rb").read()
            for d, _, names in os.walk(root) for n in names}


def test_rows_become_files(spark, tmp_path):
    spark.dataSource.register(LabelledFiles)
    root = str(tmp_path / "dataset")
    rows = [(f"{i % 3}/é {i}.jpg", bytes([i]) * i, i) for i in range(40)] + [(None, b"x", 0), ("1/no.jpg", None, 0)]
    df = spark.createDataFrame(rows, "rel_path string, content binary, more int").repartition(5)
    df.write.format("labelled_files").mode("append").save(root)
    want = {p: c for p, c, _ in rows if p and c is not None}
    assert saved(root) == want
    other = spark.createDataFrame([("1/new.jpg", b"new"), (rows[4][0], b"other")], "rel_path string, content binary")
    other.write.format("labelled_files").mode("append").save(root)
    assert saved(root) == want | {"1/new.jpg": b"new"}
    with pytest.raises(Exception, match="append"):
        other.write.format("labelled_files").mode("overwrite").save(root)


def test_a_failed_job_leaves_no_file(spark, tmp_path):
    spark.dataSource.register(LabelledFiles)
    root = str(tmp_path / "dataset")
    df = spark.range(100).repartition(4).selectExpr(
        "concat('1/', id, '.jpg') AS rel_path",
        "cast(if(id = 77, raise_error('stop'), 'x') AS binary) AS content")
    with pytest.raises(Exception, match="stop"):
        df.write.format("labelled_files").mode("append").save(root)
    assert saved(root) == {}
