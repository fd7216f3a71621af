"""Run one job from the command line and write its result as Parquet.

    python -m picforge JOB TABLES_DIR OUTPUT [key=value ...]
    python -m picforge class_dataset_export /data/catalogue /data/out/exports root=/shared/ds

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings (master, ``spark.checkpoint.dir``) come from the usual Spark
configuration files or ``PYSPARK_SUBMIT_ARGS``.

Jobs are the public functions of ``picforge.plans`` modules and the two
streaming jobs; ``key=value`` arguments are passed as keyword parameters
(integers are converted).
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from picforge.plans import backfill, classes, datasets, detections, folder_sync, replies, status, tenants
from picforge.streaming import finished_jobs, url_cache

MODULES = [detections, classes, tenants, backfill, replies, status, datasets, folder_sync]
STREAMS = {"finished_jobs_stream": finished_jobs.finished_jobs_stream,
           "resolved_url_cache_stream": url_cache.resolved_url_cache_stream}


def find_job(name: str):
    if name in STREAMS:
        return STREAMS[name]
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def _value(text: str):
    return int(text) if text.lstrip("-").isdigit() else text


def main(argv: list[str]) -> None:
    if len(argv) < 3:
        raise SystemExit(__doc__)
    name, tables_dir, output, *rest = argv
    params = dict(arg.split("=", 1) for arg in rest)
    job = find_job(name)
    spark = SparkSession.builder.appName(f"picforge-{name}").getOrCreate()
    df = job(spark, tables_dir, **{k: _value(v) for k, v in params.items()})
    df.write.mode("errorifexists").parquet(output)


if __name__ == "__main__":
    main(sys.argv[1:])
