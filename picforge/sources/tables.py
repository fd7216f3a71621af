"""Declared schemas of the catalogue tables and a reader for Parquet extracts.

Every column is nullable: the extracts carry nulls, repeats and dirty text, and
the jobs decide row by row what to do with them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from picforge.session import apply_job_settings

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Tenant accounts; delflag 0 means live.
    "accounts": _schema(("id", _L), ("delflag", _I), ("cluster", _S)),
    # Pictures labelled with a standard class.
    "class_pics": _schema(("epid", _L), ("fileid", _S), ("stdclassid", _L)),
    # Dated pictures per tenant.
    "tenant_pics": _schema(("epid", _L), ("fileid", _S), ("marketdate", T.DateType())),
    # Best-selling styles whose picture URL is to be filled.
    "top_styles": _schema(
        ("epid", _L), ("shopid", _L), ("styleid", _L), ("fileid", _S), ("url", _S),
        ("numseq", _I), ("priceseq", _I),
    ),
    "shop_styles": _schema(
        ("unit_id", _L), ("shop_id", _L), ("style_id", _L), ("fileid", _S), ("url", _S),
    ),
    # Object-detector output per stored image, as JSON text.
    "detections": _schema(("object_key", _S), ("respond", _S)),
    # Labelling rules: product name to equal, regex to search in the parents path.
    "product_class": _schema(("cid", _L), ("product", _S), ("class_name", _S)),
    # Recorded replies of the picture-URL resolver; a null body is a failed request.
    "resolver_responses": _schema(
        ("cluster", _S), ("epid", _L), ("fileid", _S), ("body", _S), ("requested_at", _TS),
    ),
    # The object store: bytes served per URL.
    "blobs": _schema(("url", _S), ("content", T.BinaryType())),
    # Files already present in the dataset folder.
    "existing_files": _schema(("rel_path", _S), ("length", _L), ("modified_at", _TS)),
    # Polled ETL server status pages.
    "status_pages": _schema(("page_id", _L), ("server", _S), ("fetched_at", _TS), ("html", _S)),
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one extract with its declared schema (no inference, no full scan)."""
    apply_job_settings(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def store_bucketed(table: DataFrame, name: str, key: str = "url", buckets: int = 1024) -> DataFrame:
    """Save ``table`` in the warehouse in buckets of ``key`` and return it as stored.

    Joins on ``key`` then move only their other side.  Exports take the stored
    ``blobs`` as an argument: image bytes are written once here and are not
    shuffled again by any export.
    """
    table.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).saveAsTable(name)
    return table.sparkSession.table(name)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              predicates: list[str] | None = None) -> DataFrame:
    """Read a database table or query.

    ``predicates`` splits the read into one partition per predicate, for
    example ``["pmod(epid, 2) = 0", "pmod(epid, 2) = 1"]``, so shards are read in
    parallel and filters run in the database.
    """
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    return spark.read.jdbc(url, table, properties=props)
