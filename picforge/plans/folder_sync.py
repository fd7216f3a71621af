"""Bring the dataset folder in line with all manifests in one run."""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picforge.operators.files import WRITTEN, fill_one, list_files, move_one, write_files
from picforge.operators.selection import lookup
from picforge.plans.datasets import sources_by_path, wanted_files
from picforge.session import broadcast_if_small, local_path, materialize, new_run_dir
from picforge.sources.tables import read_table

NEW = ("added", "replaced")


def _changer(root: str, ready: str, archive: str):
    def change(rel_path: str, action: str) -> str:
        if action == "archived":
            return move_one(root, rel_path, archive)
        if action == "added":
            return move_one(ready, rel_path, root)
        with open(os.path.join(ready, rel_path), "rb") as fh:
            return fill_one(root, rel_path, fh.read())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.assign(status=[change(*at) for at in zip(pdf["rel_path"], pdf["action"])])
    return run


def planned_changes(spark: SparkSession, tables_dir: str, folder: DataFrame) -> DataFrame:
    """What has to happen to each path that is in ``folder`` or wanted: ``rel_path, action, url, n_bytes``."""
    best = sources_by_path(wanted_files(spark, tables_dir).where("rel_path is not null"),
                           read_table(spark, tables_dir, "resolver_responses"), read_table(spark, tables_dir, "blobs"))
    now = folder.select(F.col("rel_path").alias("_path"), F.col("n_bytes").alias("_length"))
    action = (F.when(F.col("n_sources").isNull(), "archived").when(F.col("_length") > 0, "kept")
              .when(F.col("url").isNull(), "failed").when(F.col("_length") == 0, "replaced").otherwise("added"))
    return best.join(now, F.col("rel_path") == F.col("_path"), "full").select(
        F.coalesce("rel_path", "_path").alias("rel_path"), action.alias("action"), *[
            F.when(action.isin(*NEW), F.col(c)).alias(c) for c in ("url", "n_bytes")])


def dataset_folder_sync(spark: SparkSession, tables_dir: str, root: str, archive: str,
                        out_dir: str | None = None) -> DataFrame:
    """Add missing pictures, fill empty files and move files nobody wants from ``root`` to ``archive``.

    All new files are written under a hidden name first; if one cannot be
    written the run ends with an error and the folder as it was.  A file that
    another writer has added or filled meanwhile stays.  Returns an outcome for
    each path, which is also written to ``out_dir``.
    """
    folder = materialize(list_files(spark, root, digest=False), "folder")
    plan = materialize(planned_changes(spark, tables_dir, folder).withColumn(
        "row_id", F.monotonically_increasing_id()), "plan")
    blobs = read_table(spark, tables_dir, "blobs")
    new = broadcast_if_small(plan.where(F.col("action").isin(*NEW)).select(
        "row_id", "rel_path", F.col("url").alias("_u")))
    root = os.path.abspath(local_path(root))
    ready = os.path.join(root, f".{uuid.uuid4().hex}.part")
    try:
        written = write_files(new.join(blobs, new["_u"] == blobs["url"]), ready, flush_once=True)
        failed = materialize(written, "ready").where(F.col("write_status") != WRITTEN).count()
        if failed:
            raise OSError(f"{failed} new files could not be written; {root} is unchanged")
        changes = plan.where(F.col("action").isin("archived", *NEW)).select("rel_path", "action")
        done = materialize(changes.repartition("rel_path").mapInPandas(
            _changer(root, ready, os.path.abspath(local_path(archive))),
            "rel_path string, action string, status string"), "changed")
        missed = done.where(F.col("status") != WRITTEN).select(
            F.col("rel_path").alias("_path"), F.col("status").alias("_status"))
        table = os.path.join(out_dir or new_run_dir(spark, "folder-sync"), "outcomes")
        # A path that changed meanwhile is as good as kept; other failures show as they are.
        action = F.when(F.col("_status") == "exists", "kept").otherwise(F.coalesce("_status", "action"))
        lookup(plan, missed, {"rel_path": "_path"}).select(
            "rel_path", action.alias("action"), *[F.when(F.col("_status").isNull(), F.col(c)).alias(c)
                                                  for c in ("url", "n_bytes")]).write.parquet(table)
    finally:
        shutil.rmtree(ready, ignore_errors=True)        # made by this run, under a new name
    return spark.read.parquet(table)
