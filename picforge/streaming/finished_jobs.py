"""Finished jobs as a stream of status pages: one row per (server, job).

Pages may arrive in any order and late.  Per job the result keeps the greatest
finish time, the number of report rows and the page of the latest poll — all
order-independent aggregates — so the final table does not depend on arrival
order or batch boundaries.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from picforge.plans.status import finished_rows
from picforge.operators.markup import parse_pages
from picforge.session import is_folder, new_run_dir
from picforge.sources.tables import SCHEMAS, table_path
from picforge.streaming.upsert import append, current

KEYS = ["server", "job_id"]
SCHEMA = T.StructType([
    T.StructField("server", T.StringType()), T.StructField("job_id", T.StringType()),
    T.StructField("finished_at", T.TimestampNTZType()), T.StructField("n_reports", T.LongType()),
    T.StructField("last_page_id", T.LongType()),
])


def job_updates(pages: DataFrame) -> DataFrame:
    """Running per-job aggregate over a (streaming) DataFrame of status pages."""
    parsed = parse_pages(pages.select("page_id", "server", "fetched_at", "html"))
    rows = finished_rows(parsed)
    return rows.groupBy(*KEYS).agg(
        F.max("finished_at").alias("finished_at"),
        F.count(F.lit(1)).alias("n_reports"),
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("last_page_id"),
    )


def start(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
          pattern: str = "status_pages*.parquet", max_files: int = 1000, available_now: bool = True):
    """Start the stream over Parquet files of status pages in ``source_dir``."""
    pages = (spark.readStream.schema(SCHEMAS["status_pages"])
             .option("pathGlobFilter", pattern).option("maxFilesPerTrigger", max_files)
             .parquet(source_dir))
    writer = (job_updates(pages).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: append(batch, batch_id, table)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def finished_jobs_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stream over the status pages until caught up; return the job table."""
    target = out_dir or new_run_dir(spark, "finished-jobs-stream")
    table = os.path.join(target, "jobs")
    checkpoint = os.path.join(target, "checkpoint")
    files = table_path(tables_dir, "status_pages")
    # A table is one file among others, or a folder of part files.
    query = (start(spark, files, table, checkpoint, pattern="*") if is_folder(spark, files)
             else start(spark, tables_dir, table, checkpoint, pattern="status_pages.parquet"))
    query.awaitTermination()
    return current(spark, table, SCHEMA, KEYS)
