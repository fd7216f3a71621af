"""Session settings the jobs rely on, the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# SQL settings the jobs need.  They are runtime settings, so a job can apply
# them to whatever session it is given.
JOB_SETTINGS = {
    # Adaptive execution: coalesce small shuffle partitions and split skewed
    # join partitions (one account owns a tenth of all pictures).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Small shuffles stay spread over all cores: JSON is parsed after some of them.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Let the optimizer plan a per-group limit (map-side top-k) for k up to 5000,
    # so the 4999-per-class cut runs before the shuffle.
    "spark.sql.optimizer.windowGroupLimitThreshold": "5000",
    # Runtime bloom filters prune the large side of selective joins before shuffling.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    # JSON objects may repeat a key; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Upper bound on rows a side may have to be broadcast.  Sides are counted
# before the hint is applied; above the bound the join shuffles instead.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 64 << 20


def apply_job_settings(spark: SparkSession) -> None:
    """Apply ``JOB_SETTINGS`` to the session (idempotent)."""
    for key, value in JOB_SETTINGS.items():
        if key == "spark.sql.optimizer.windowGroupLimitThreshold":
            current = int(spark.conf.get(key, "0") or 0)
            if current >= int(value):
                continue
        spark.conf.set(key, value)


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a folder every executor can reach; it is never
    replaced by a machine-local folder there.  In local mode, when the setting
    is missing, a fresh temporary folder is created and registered.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    existing = sc.getCheckpointDir()
    if existing:
        return existing
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="picforge-work-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: set it to a folder every executor can reach"
    )


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file functions can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as Spark's readers and writers resolve it: without a scheme it
    belongs to the default file system, which need not be the local one."""
    fs, hpath = _hadoop_fs(spark, path)
    return str(fs.makeQualified(hpath).toString())


def is_local(spark: SparkSession, path: str) -> bool:
    """Whether Spark would look for ``path`` on local or mounted disks."""
    return qualified(spark, path).startswith("file:")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the work folder for one run of a job.

    Local and mounted folders are created here; on other file systems (HDFS,
    object stores) Spark's writers create the folder with their first output.
    """
    base = work_dir(spark)
    name = f"{purpose}-{uuid.uuid4().hex}"
    if is_local(spark, base):
        path = os.path.join(local_path(base), "picforge", name)
        os.makedirs(path, exist_ok=True)
        return path
    return base.rstrip("/") + "/picforge/" + name


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system."""
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system."""
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def small_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
               max_bytes: int = DEFAULT_BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """Write a join side once; returns it read back, and whether it is small.

    A small side carries a broadcast hint.  Rows and file size are those of
    the written table, so the hint rests on measured sizes, a large side is
    not computed again, and a later call sees tables as they are then.
    """
    path = new_run_dir(df.sparkSession, "side") + "/table"
    df.write.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    fs, hpath = _hadoop_fs(df.sparkSession, path)
    small = fs.getContentSummary(hpath).getLength() <= max_bytes and stored.count() <= max_rows
    return (F.broadcast(stored), True) if small else (stored, False)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``small_side`` for callers that join the same way whatever the size.

    Without the hint the join shuffles, and adaptive execution handles skew.
    """
    return small_side(df, max_rows)[0]


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared work folder and read it back.

    Cuts lineage like a reliable checkpoint, in one job (an eager checkpoint
    of an uncached plan computes it twice), and fixes values such as generated
    row ids for every later use, also after a lost executor.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose) + "/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``partitions`` tasks (default: the cluster's cores).

    For CPU-heavy per-row stages (JSON, HTML) over inputs read straight from
    files that arrive in few partitions, such as a small file with one row
    group.  Inputs that already have enough partitions are returned unchanged,
    so at scale this adds no shuffle.  Call it only on DataFrames without a
    shuffle in their plan: counting partitions after a shuffle makes adaptive
    execution run the stages before it.
    """
    if df.isStreaming:
        return df
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def in_parts(batches: Iterator[pd.DataFrame], rows: int = 200) -> Iterator[pd.DataFrame]:
    """``batches`` cut into parts of at most ``rows`` rows.

    For Python stages that make much more of a row than they receive, such as
    pages: only one part's results are in memory at a time.
    """
    for pdf in batches:
        for start in range(0, len(pdf), rows):
            yield pdf.iloc[start:start + rows]
