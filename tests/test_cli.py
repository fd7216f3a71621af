"""The command-line runner writes a job's result as Parquet."""

import os
import tempfile

import pytest

from picforge.__main__ import find_job, main
from picforge.plans import classes


def test_runs_a_job(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="picforge-cli-"), "result")
    tables = os.path.join(data_root, "sf0.01")
    main(["first_ten_classes", tables, out, "n=1"])
    rows = spark.read.parquet(out).collect()
    want = classes.first_ten_classes(spark, tables, n=1).collect()
    assert rows == want and len(rows) == 1


def test_unknown_job():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
