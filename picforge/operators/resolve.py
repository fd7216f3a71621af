"""URL resolution: request keys to first URLs, with failures as rows.

The resolver is reached through its replies.  ``latest_replies`` reduces a
table of recorded replies (one row per request made) to the reply in force per
key; ``fetch_replies`` produces such a table by calling a transport on
executors, paced per partition.  ``resolve`` joins request keys to replies and
classifies each outcome, so a bad reply never stops a job.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from picforge.functions.paths import DEFAULT_RESOLVER_BASE, resolver_url
from picforge.functions.replies import BAD_INPUT, first_url, reply_status
from picforge.session import in_parts, small_side

KEY = ["cluster", "epid", "fileid"]


def classify_replies(replies: DataFrame, body: str = "body") -> DataFrame:
    """Add ``status`` and ``url`` (url only for ok) for each reply body."""
    with_url = replies.withColumn("_url", first_url(F.col(body)))
    return with_url.withColumn("status", reply_status(F.col(body), F.col("_url"))).withColumn(
        "url", F.when(F.col("status") == "ok", F.col("_url"))
    ).drop("_url")


def latest_replies(replies: DataFrame) -> DataFrame:
    """The reply in force per key: greatest ``requested_at``, ties by greatest body, null lowest.

    A struct maximum does this in one partial aggregation; a key asked many
    times costs one row per map task before the shuffle.
    """
    latest = replies.where(F.col("cluster").isNotNull() & F.col("epid").isNotNull()
                           & F.col("fileid").isNotNull())
    latest = latest.groupBy(*KEY).agg(F.max(F.struct("requested_at", "body")).alias("_r"))
    return latest.select(*KEY, F.col("_r.requested_at").alias("requested_at"),
                         F.col("_r.body").alias("body"))


def resolve(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Resolve distinct request keys: ``(cluster, epid, fileid, status, url)``.

    ``bad_input`` when a key part is null, ``network_error`` when there is no
    reply or its body is null, then the reply's own status.  Only the replies
    in force for requested keys are parsed.  The key set is written once and
    measured; when small, replies are first cut to the requested keys by a
    broadcast semi-join, so the reply history is never reduced as a whole.
    """
    keys, small = small_side(requests.select(*KEY).distinct())
    if small:
        known = (F.col("cluster").isNotNull() & F.col("epid").isNotNull()
                 & F.col("fileid").isNotNull())
        replies = replies.join(keys.where(known), KEY, "left_semi")
    latest = latest_replies(replies).select(*[F.col(k).alias(f"_l_{k}") for k in KEY], "body")
    joined = keys.join(latest, [keys[k] == latest[f"_l_{k}"] for k in KEY], "left")
    classified = classify_replies(joined.select(*KEY, "body"))
    null_part = F.col("cluster").isNull() | F.col("epid").isNull() | F.col("fileid").isNull()
    status = F.when(null_part, F.lit(BAD_INPUT)).otherwise(F.col("status"))
    return classified.select(*KEY, status.alias("status"),
                             F.when(status == "ok", F.col("url")).alias("url"))


def split_failures(outcomes: DataFrame, status: str = "status") -> DataFrame:
    """Add ``failed`` and ``error`` (the status of failed rows, else null)."""
    failed = F.col(status) != "ok"
    return outcomes.withColumn("failed", failed).withColumn(
        "error", F.when(failed, F.col(status))
    )


def request_urls(requests: DataFrame, base: str = DEFAULT_RESOLVER_BASE) -> DataFrame:
    """Distinct request keys with the resolver URL to call."""
    keys = requests.select(*KEY).distinct()
    return keys.withColumn(
        "request_url", resolver_url(F.col("cluster"), F.col("epid"), F.col("fileid"), base)
    )


def _paced_calls(transport: Callable[[str], str | None], pause_every: int, pause_s: float,
                 sleep: Callable[[float], None] = time.sleep,
                 ) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done = 0
        for pdf in in_parts(batches):
            bodies = []
            stamps = []
            for url in pdf["request_url"]:
                body = None
                if url is not None:
                    try:
                        body = transport(url)
                    except Exception:  # a failed request is a row, not a failed job
                        body = None
                    done += 1
                    if pause_every and done % pause_every == 0:
                        sleep(pause_s)
                bodies.append(body)
                stamps.append(pd.Timestamp.now(tz="UTC").tz_localize(None))
            out = pdf.drop(columns=["request_url"])
            out["body"] = bodies
            out["requested_at"] = stamps
            yield out
    return run


def fetch_replies(requests: DataFrame, transport: Callable[[str], str | None],
                  base: str = DEFAULT_RESOLVER_BASE, partitions: int | None = None,
                  pause_every: int = 40, pause_s: float = 1.0) -> DataFrame:
    """Call the resolver for each distinct key on executors; returns a reply table.

    ``transport(url)`` returns the decoded body or raises; any exception
    becomes a null body (network error).  Each partition pauses ``pause_s``
    after every ``pause_every`` calls, so ``partitions`` sets the request
    budget (about ``partitions * pause_every / pause_s`` calls per second).
    Persist or write the result before using it twice: every action would
    otherwise call the service again.
    """
    urls = request_urls(requests, base)
    if partitions:
        urls = urls.repartition(partitions, *KEY)
    schema = T.StructType([
        T.StructField("cluster", T.StringType()), T.StructField("epid", T.LongType()),
        T.StructField("fileid", T.StringType()), T.StructField("body", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ])
    return urls.mapInPandas(_paced_calls(transport, pause_every, pause_s), schema)


def http_transport(timeout_s: float = 10.0, headers: dict | None = None) -> Callable[[str], str]:
    """A picklable GET transport returning the UTF-8 body."""
    def get(url: str) -> str:
        import urllib.request
        req = urllib.request.Request(url, headers=dict(headers or {}))
        with urllib.request.urlopen(req, timeout=timeout_s) as resp:
            return resp.read().decode("utf-8")
    return get
