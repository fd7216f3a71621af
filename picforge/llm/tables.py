"""Shared steps of the corpus operators: reading, written intermediates, Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from picforge.session import work_dir

# Texts reach Python in batches of at most this many bytes and rows, so that a
# worker's memory does not depend on how long the documents are.
BATCH_BYTES = 4 << 20
BATCH_ROWS = 2_500
# Rows of a written table that may be sent to every task (about 16 bytes each).
BROADCAST_ROWS = 1_000_000


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the corpus, a Parquet file or a folder of them."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor repeats only its own tasks and generated ids stay as they are.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark).rstrip('/')}/corpus/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_or_not(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A written table, with the hint to send it to all tasks if it has few enough rows."""
    return F.broadcast(df) if df.count() <= rows else df


def bound_batches(spark: SparkSession) -> None:
    """Bound the Arrow batches exchanged with Python by bytes as well as rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def column(name: str):
    """A column by its exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def other_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Columns of ``df`` that a result with columns ``names`` leaves as they are."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def renamed(df: DataFrame, used: Sequence[str]) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``df`` with all columns but ``used`` renamed, and a function that undoes it.

    Operators may then add columns of any name; the function picks the columns
    of ``df`` from their result, under their old names and in their old order.
    """
    names = [c if c in used else f"__own{i}" for i, c in enumerate(df.columns)]
    return df.toDF(*names), lambda result: result.select(
        *[column(n).alias(c) for n, c in zip(names, df.columns)])


def arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def in_arrow(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[list[pa.Array]]],
             schema: T.StructType) -> DataFrame:
    """``mapInArrow`` by position, so that any column name works.

    ``run`` yields the arrays of each result batch in the order of ``schema``.
    """
    bound_batches(df.sparkSession)
    plain = T.StructType([T.StructField(f"c{i}", f.dataType) for i, f in enumerate(schema)])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for arrays in run(batches):
            yield pa.RecordBatch.from_arrays(arrays, plain.names)

    numbered = df.toDF(*[f"a{i}" for i in range(len(df.columns))])
    return numbered.mapInArrow(rows, plain).toDF(*schema.names)


def map_column(df: DataFrame, source: str, fields: Sequence[T.StructField],
               start: Callable[[], Callable[[pa.Array], list]], drop: Sequence[str] = (),
               ) -> DataFrame:
    """Add columns computed from the column ``source`` in Arrow batches.

    ``start`` runs once in each task and returns the function that turns an
    array of values into one array (or list) per new field.  A column of
    ``df`` with the name of a new field is replaced; those in ``drop`` go.
    """
    kept = other_columns(df, [f.name for f in fields] + list(drop))
    schema = T.StructType([df.schema[c] for c in kept] + list(fields))
    types = [arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        compute = None
        for batch in batches:
            compute = compute or start()
            made = compute(batch.column(len(kept)))
            made = [m if isinstance(m, pa.Array) else pa.array(m, t)
                    for m, t in zip(made, types)]
            yield batch.columns[: len(kept)] + made

    return in_arrow(df.select(*[column(c) for c in kept], column(source)), run, schema)
