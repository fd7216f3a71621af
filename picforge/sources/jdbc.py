"""Write keyed URL updates back to the source database: staged in batches, merged once.

Spark's JDBC writer inserts the update rows into a staging table with
prepared statements (values travel as data, never as SQL text), ``batch_size``
rows per round trip, from many tasks in parallel.  One ``MERGE`` (or, for
databases without it, one ``UPDATE … FROM``) then applies the whole set in a
single transaction on the driver's connection, so a failure leaves the target
table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_BATCH = 20


def _quote(name: str) -> str:
    if not name.replace("_", "").replace(".", "").isalnum():
        raise ValueError(f"unsupported identifier: {name!r}")
    return ".".join(f'"{part}"' for part in name.split("."))


def merge_statement(target: str, staging: str, keys: list[str], column: str,
                    dialect: str = "merge", only_null: bool = False) -> str:
    """The statement applying ``staging`` to ``target`` (identifiers only; no values)."""
    t, s = _quote(target), _quote(staging)
    on = " AND ".join(f"t.{_quote(k)} = s.{_quote(k)}" for k in keys)
    col = _quote(column)
    extra = f" AND t.{col} IS NULL" if only_null else ""
    if dialect == "merge":
        return (f"MERGE INTO {t} t USING {s} s ON {on} "
                f"WHEN MATCHED{extra} THEN UPDATE SET {col} = s.{col}")
    if dialect == "update_from":
        return f"UPDATE {t} t SET {col} = s.{col} FROM {s} s WHERE {on}{extra}"
    raise ValueError(f"unknown dialect {dialect!r}")


def stage_updates(updates: DataFrame, url: str, staging: str, properties: dict,
                  batch_size: int = DEFAULT_BATCH) -> None:
    """Replace ``staging`` with the update rows, inserted ``batch_size`` rows per batch."""
    props = dict(properties)
    props["batchsize"] = str(batch_size)
    props.setdefault("isolationLevel", "READ_COMMITTED")
    updates.write.jdbc(url, staging, mode="overwrite", properties=props)


def apply_staged(spark: SparkSession, url: str, statement: str, properties: dict) -> int:
    """Run ``statement`` in one transaction; returns the number of rows changed."""
    jvm = spark.sparkContext._jvm
    info = jvm.java.util.Properties()
    for k, v in properties.items():
        info.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            changed = stmt.executeUpdate(statement)
            conn.commit()
            return changed
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()


def merge_updates(updates: DataFrame, url: str, target: str, keys: list[str],
                  column: str = "url", properties: dict | None = None,
                  staging: str | None = None, batch_size: int = DEFAULT_BATCH,
                  dialect: str = "merge", only_null: bool = False) -> int:
    """Stage ``updates`` (keys and ``column``) and merge them into ``target`` atomically."""
    props = dict(properties or {})
    stage = staging or f"{target}_staging"
    stage_updates(updates.select(*keys, column), url, stage, props, batch_size)
    return apply_staged(updates.sparkSession, url, merge_statement(
        target, stage, keys, column, dialect, only_null), props)
