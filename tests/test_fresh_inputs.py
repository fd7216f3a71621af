"""Jobs see tables as they are at the call, in one file or a folder of part files."""

import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from picforge.functions.detections import confidence_value, field_text, first_product
from picforge.functions.replies import first_url
from picforge.plans import classes, detections
from picforge.streaming import finished_jobs, url_cache


@pytest.fixture
def tables(data_root, tmp_path):
    """A copy of the smallest tables that a test may change."""
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in os.listdir(os.path.join(data_root, "sf0.001")):
        source = os.path.join(data_root, "sf0.001", name)
        if os.path.isfile(source):
            shutil.copyfile(source, folder / name)
    return str(folder)


def replace(df, path):
    """Put ``df`` in place of the table file that it was read from."""
    rows = df.toPandas()
    rows.to_parquet(path, index=False)


def test_replaced_sides_take_effect(spark, tables):
    accounts, rules = f"{tables}/accounts.parquet", f"{tables}/product_class.parquet"
    assert classes.live_account_join(spark, tables).count() > 0
    assert detections.label_detections(spark, tables).count() > 0
    replace(spark.read.parquet(accounts).withColumn("delflag", F.lit(1)), accounts)
    replace(spark.read.parquet(rules).withColumn("product", F.lit("no such product")), rules)
    assert classes.live_account_join(spark, tables).count() == 0
    assert detections.label_detections(spark, tables).count() == 0


@pytest.mark.parametrize("name,job", [("status_pages", finished_jobs.finished_jobs_stream),
                                      ("resolver_responses", url_cache.resolved_url_cache_stream)])
def test_streams_read_folders_of_part_files(spark, tables, name, job):
    single = {tuple(r) for r in job(spark, tables).collect()}
    path = f"{tables}/{name}.parquet"
    spark.read.parquet(path).repartition(4).write.parquet(f"{path}.parts")
    os.rename(path, f"{tables}/old-{name}")
    os.rename(f"{path}.parts", path)
    assert single and {tuple(r) for r in job(spark, tables).collect()} == single


def test_only_whole_json_counts(spark):
    bodies = ['{"data":{"url":["http://x"]}}', '{"data":{"url":["http://x"]}} junk',
              '{"a":1,"a":2,"data":{"url":["http://x"]}}', '{"data":{"url":["http://x"]}},"#end"]']
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select(
        first_url(F.col("body"))).collect()
    assert [r[0] for r in rows] == ["http://x", None, "http://x", None]
    text = '{"Products":[{"Name":"coat"}]} tail'
    row = spark.createDataFrame([(text,)], "r string").select(
        field_text(first_product(F.col("r")), "Name")).first()
    assert row[0] is None


def test_numbers_keep_their_spelling(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spelled = ["95.50", "90.0", "9.5e1", "1E2", "98", "-0", "12345678901234567890123"]
    texts = [f'{{"Box":[1.50,"2.50, \\"3.50"],"Products":[{{"Confidence": {n} }}]}}' for n in spelled]
    texts += [json.dumps({"Products": f'[{{"Confidence":{n}}}]'}) for n in spelled]
    col = F.col("r")
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, r string").select(
        "i", field_text(first_product(col), "Confidence").alias("text")).withColumn(
        "value", confidence_value(F.col("text"))).orderBy("i").collect()
    assert [r["text"] for r in got] == spelled * 2
    assert [r["value"] is None for r in got[:4]] == [False, False, True, True]


def test_long_and_faulty_texts(spark):
    note = '"{}' * 100_000 + "7"
    long = json.dumps({"Note": note, "More": [["x", "-"]] * 20_000, "Products": [{"Confidence": 7}]})
    texts = [long] + [f'{{"Products":[{{"Confidence":{n}}}]}}' for n in ("01", "1.", "+1", "1 2", "-", "NaN")]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, r string").select(
        field_text(first_product(F.col("r")), "Confidence")).collect()
    assert [r[0] for r in rows] == ["7"] + [None] * 6
