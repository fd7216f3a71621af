"""Poll ETL status pages as polls fall due and keep a log of every job's status changes.

Polls arrive as a stream and may be late.  Each batch requests its pages,
writes every outcome, and only then reads them: a restart takes up a saved
outcome and asks no server twice.  For the jobs seen in a batch the log is
written anew from all their sightings, so a late poll corrects it.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from picforge.operators.fetch import basic_auth_header, bytes_transport
from picforge.operators.markup import parse_pages, table_rows
from picforge.plans.status import MIN_CELLS, named_cells
from picforge.session import in_parts, new_run_dir, path_exists

# From a poll (page_id, server, fetched_at) and request headers to the raw page.
PageService = Callable[[dict, dict[str, str]], bytes]

POLL = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("server", T.StringType()),
                     T.StructField("fetched_at", T.TimestampNTZType())])
OUTCOME = T.StructType(POLL.fields + [T.StructField("html", T.StringType()), T.StructField("error", T.StringType())])
JOB = ["server", "job_id"]
LOG = T.StructType([
    T.StructField("server", T.StringType()), T.StructField("job_id", T.StringType()),
    T.StructField("page_id", T.LongType()), T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("previous_status", T.StringType()), T.StructField("status", T.StringType()),
])


def http_pages(path: str = "/", timeout_s: float = 10.0) -> PageService:
    """A service that gets ``http://server/path``."""
    def get(poll: dict, headers: dict[str, str]) -> bytes:
        return bytes_transport(timeout_s, headers)(f"http://{poll['server']}{path}")
    return get


def poll_pages(polls: DataFrame, service: PageService, login: tuple[str, str]) -> DataFrame:
    """Request the page of every poll: its text, or the error that the request ended with."""
    headers = basic_auth_header(*login)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in in_parts(batches):
            pages, errors = [], []
            for poll in pdf.to_dict("records"):
                page, error = None, None
                try:
                    page = service(poll, headers).decode()
                except Exception as exc:  # a failed poll is a row, not a failed job
                    error = f"{type(exc).__name__}: {exc}"
                pages.append(page)
                errors.append(error)
            yield pdf.assign(html=pages, error=errors)
    return polls.select(*POLL.names).mapInPandas(run, OUTCOME)


def sightings(outcomes: DataFrame) -> DataFrame:
    """The status of each job on each page; if a page lists a job repeatedly its last row counts."""
    rows = named_cells(table_rows(parse_pages(outcomes.where("error is null").select(*POLL.names, "html")),
                                  POLL.names))
    return rows.where(F.col("n_cells") >= MIN_CELLS).groupBy(*JOB, "page_id", "fetched_at").agg(
        F.max_by("status", "row_no").alias("status"))


def status_changes(seen: DataFrame) -> DataFrame:
    """Each job's first sighting and every one whose status differs from the sighting before."""
    order = Window.partitionBy(*JOB).orderBy("fetched_at", "page_id")
    before = seen.withColumn("previous_status", F.lag("status").over(order)).withColumn(
        "_first", F.row_number().over(order) == 1)
    return before.where(F.col("_first") | ~F.col("status").eqNullSafe(F.col("previous_status"))).select(
        *JOB, "page_id", F.col("fetched_at").alias("changed_at"), "previous_status", "status")


def handle(polls: DataFrame, batch_id: int, out_dir: str, service: PageService, login: tuple[str, str]) -> None:
    """Ask, save, read and log one batch; steps saved by a run that stopped are taken as they are."""
    spark = polls.sparkSession
    outcomes = f"{out_dir}/polls/batch={batch_id}"
    if not path_exists(spark, f"{outcomes}/_SUCCESS"):
        poll_pages(polls, service, login).write.mode("overwrite").parquet(outcomes)
    seen = f"{out_dir}/sightings"
    sightings(spark.read.schema(OUTCOME).parquet(outcomes)).write.mode("overwrite").parquet(
        f"{seen}/batch={batch_id}")
    # Of two batches with the same poll, both sightings are one.
    every = spark.read.parquet(seen).drop("batch").distinct()
    now = spark.read.parquet(f"{seen}/batch={batch_id}").select(*JOB).distinct()
    status_changes(every.join(now, JOB, "left_semi")).write.mode("overwrite").parquet(
        f"{out_dir}/log/batch={batch_id}")


def current_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The log: of every job the rows that the latest batch with a sighting of it wrote."""
    if not path_exists(spark, f"{out_dir}/log"):
        return spark.createDataFrame([], LOG)
    rows = spark.read.schema(T.StructType(LOG.fields + [T.StructField("batch", T.LongType())])).parquet(
        f"{out_dir}/log")
    latest = rows.groupBy(*JOB).agg(F.max("batch").alias("batch"))
    return rows.join(latest, [*JOB, "batch"], "left_semi").select(*LOG.names)


def monitor_jobs(spark: SparkSession, polls_dir: str, service: PageService, login: tuple[str, str],
                 out_dir: str | None = None, pattern: str = "*.parquet", max_files: int = 1000,
                 available_now: bool = True) -> DataFrame:
    """Follow the polls in the Parquet files of ``polls_dir`` and return the log.

    ``out_dir`` holds the outcomes (``polls``), which other jobs can read as
    status pages, the log and the stream's progress; run again with it, the
    monitor goes on where it stopped.
    """
    out_dir = out_dir or new_run_dir(spark, "job-monitor")
    polls = (spark.readStream.schema(POLL).option("pathGlobFilter", pattern)
             .option("maxFilesPerTrigger", max_files).parquet(polls_dir))
    writer = polls.writeStream.option("checkpointLocation", os.path.join(out_dir, "checkpoint")).foreachBatch(
        lambda batch, batch_id: handle(batch, batch_id, out_dir, service, login))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    query.awaitTermination()
    return current_log(spark, out_dir)
