"""Stages whose cost must not depend on how much arrives at once."""

import os
from types import SimpleNamespace

import pandas as pd
from pyspark.sql import functions as F

from picforge.functions.detections import first_product
from picforge.streaming.job_monitor import poll_pages

PAGES = pd.DataFrame({"page_id": range(1000), "html": "<table><tr><td>a</td></tr></table>"})


def python_stage(schema=None):
    """Stands for a table; gives back the function that would run on its batches."""
    table = SimpleNamespace(schema=schema, mapInPandas=lambda run, _: run)
    table.select = lambda *_: table
    return table


def test_polled_pages_leave_before_all_are_there():
    asked = []
    poll = poll_pages(python_stage(), lambda poll, _: asked.append(poll) or b"page", ("monitor", "made up"))
    assert len(next(poll(iter([PAGES[["page_id"]]])))) == len(asked) <= 200


def test_each_text_is_parsed_once(spark):
    plan = spark.createDataFrame([("{}",)], "respond string").select(first_product(F.col("respond")).alias("first"))
    # The reply and a list of products inside a string.
    assert plan._jdf.queryExecution().analyzed().toString().count("parse_json(") == 2
