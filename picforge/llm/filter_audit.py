"""How document filters interact: what each one removes in every order of applying them.

A filter's effect depends on the filters before it: it may remove much alone
and nothing new after others.  Documents are judged by all filters at once;
whatever the order, a document stays while it fails none of the filters so
far, so counts for each set of filters answer all orders.

The counts of a text come from one pass of a byte transducer over its UTF-8
form.  A table gives each byte's class.  No count looks further back than one
byte, so the class of the last byte is the transducer's state, and a whole
batch of texts is read in a few array operations.  Its word spans go into a
hash table that compares the bytes themselves before it calls two words equal.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from picforge.llm.tables import column, map_column, read, written

LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
SYMBOLS = b"#$%&*|"

# Classes of bytes: the states of the transducer.
SPACE, LATER, CAPITAL, SYMBOL, OTHER = range(5)


def _byte_classes() -> np.ndarray:
    """The class of every byte; bytes after the first of a character are ``LATER``."""
    table = np.full(256, OTHER, np.uint8)
    table[[0x20, *range(0x09, 0x0E)]] = SPACE
    table[0x80:0xC0] = LATER
    table[ord("A"):ord("Z") + 1] = CAPITAL
    table[list(SYMBOLS)] = SYMBOL
    return table


BYTE_CLASSES = _byte_classes()

COUNTS = [T.StructField(n, T.LongType())
          for n in ("n_words", "n_distinct_words", "n_capitals", "n_code_points", "n_symbols")]


def text_counts(texts: pa.Array) -> list[np.ndarray]:
    """The columns of ``COUNTS`` for an array of texts; null texts count as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    if not len(texts):
        return [np.zeros(0, np.int64) for _ in COUNTS]
    # A white space before each text ends the last word of the one before it.
    texts = pc.binary_join_element_wise(pa.scalar(b" ", pa.large_binary()), texts,
                                        pa.scalar(b"", pa.large_binary()))
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = memoryview(texts.buffers()[2])[ends[0]:ends[-1]].tobytes()
    ends = ends - ends[0]
    state = BYTE_CLASSES[np.frombuffer(raw, np.uint8)]

    def per_text(at: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(at, ends))

    blank = state == SPACE
    change = np.flatnonzero(np.diff(blank, append=True)) + 1
    first, last = change[0::2], change[1::2]
    words = per_text(first)
    distinct, done = [], 0
    first, last = first.tolist(), last.tolist()
    for n in words.tolist():
        distinct.append(len({raw[a:b] for a, b in zip(first[done:done + n], last[done:done + n])}))
        done += n
    return [words, np.array(distinct, np.int64), per_text(np.flatnonzero(state == CAPITAL)),
            per_text(np.flatnonzero(state != LATER)) - 1, per_text(np.flatnonzero(state == SYMBOL))]


def with_text_counts(docs: DataFrame, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the columns of ``COUNTS`` for the whole texts."""
    return map_column(docs, text, COUNTS, lambda: text_counts, drop=drop)


def failures() -> dict[str, Column]:
    """Conditions under which a document with text counts fails the first four filters."""
    return {
        "A": F.col("n_words") < LEAST_WORDS,
        "B": 100 * F.col("n_distinct_words") < LEAST_DISTINCT_PERCENT * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > MOST_CAPITALS_PERCENT * F.col("n_code_points"),
        "D": F.col("n_symbols") > 0,
    }


def with_later_copy(docs: DataFrame, digest: str, doc_id: str = "doc_id",
                    flag: str = "later_copy") -> DataFrame:
    """Whether a row with a smaller id has the same ``digest``.

    The first row of each digest is looked up by digest and id together, so
    the copies of one text are spread over all tasks; what is not found there
    is a later copy.  Rows without an id are no later copies, and no row is a
    copy of them.
    """
    first = docs.where(F.col(doc_id).isNotNull()).groupBy(F.col(digest).alias("_digest")).agg(
        F.min(doc_id).alias("_first"))
    own = docs.join(first, (docs[digest] == first["_digest"]) & (docs[doc_id] == first["_first"]), "left")
    return own.withColumn(flag, F.col("_first").isNull() & F.col(doc_id).isNotNull()).drop(
        "_digest", "_first")


def filter_interactions(judged: DataFrame, filters: dict[str, Column], part: str,
                        lost: dict[str, Column]) -> DataFrame:
    """For each part, each order of the filters and each step, what the step's filter does.

    ``filters`` maps one-letter names to conditions under which a row fails.
    ``lost`` maps names of result columns to the rows to count among those a
    step removes.  Returns ``part``, ``filter_order``, ``step`` and the counts
    ``kept``, ``removed``, ``redundant``, ``unique_fails``, those of ``lost``
    and ``shapley``, the rows removed by the filter summed over all orders.
    Null conditions count as not failing and not lost, a null part as "".
    """
    names, sets = "".join(filters), range(1 << len(filters))

    def mask_of(letters: Column) -> Column:
        return sum((F.when(F.contains(letters, F.lit(name)), 1 << i).otherwise(0)
                    for i, name in enumerate(names)), F.lit(0))

    failed = sum((F.when(cond, 1 << i).otherwise(0) for i, cond in enumerate(filters.values())), F.lit(0))
    rows = judged.select(F.coalesce(F.col(part), F.lit("")).alias("part"), failed.alias("_failed"),
                         *[F.coalesce(cond, F.lit(False)).alias(name) for name, cond in lost.items()])

    def survivors(where: Column) -> Column:
        return F.array(*[F.count_if(where & (F.col("_failed").bitwiseAND(F.lit(s)) == 0)) for s in sets])

    counted = rows.groupBy("part").agg(
        survivors(F.lit(True)).alias("_all"), *[survivors(F.col(name)).alias(f"_{name}") for name in lost])
    orders = F.lit(["".join(p) for p in permutations(names)])
    steps = counted.withColumn("filter_order", F.explode(orders)).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(names)))))
    own = mask_of(F.substring("filter_order", F.col("step"), F.lit(1)))
    steps = steps.withColumn("_own", own).withColumn(
        "_before", mask_of(F.substring("filter_order", F.lit(1), F.col("step") - 1)))

    def left(group: str, letters: Column) -> Column:
        return F.get(F.col(group), letters)

    before, after = F.col("_before"), F.col("_before") + F.col("_own")
    removed = left("_all", before) - left("_all", after)
    full = len(sets) - 1
    # Rows a filter removes after the set s, times the orders in which exactly s comes first.
    shares = [F.when(F.lit(s).bitwiseAND(F.col("_own")) == 0,
                     factorial(s.bit_count()) * factorial(len(names) - 1 - s.bit_count())
                     * (left("_all", F.lit(s)) - left("_all", F.lit(s) + F.col("_own")))).otherwise(0)
              for s in sets if s != full]
    return steps.select(
        "part", "filter_order", "step", left("_all", after).alias("kept"), removed.alias("removed"),
        (left("_all", F.lit(0)) - left("_all", F.col("_own")) - removed).alias("redundant"),
        (left("_all", full - F.col("_own")) - left("_all", F.lit(full))).alias("unique_fails"),
        *[(left(f"_{name}", before) - left(f"_{name}", after)).alias(name) for name in lost],
        sum(shares[1:], shares[0]).cast("long").alias("shapley"))


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with text counts, ``later_copy`` and what the labels say, without their texts."""
    plain = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
    digested = plain.withColumn("digest", F.unhex(F.sha2("text", 256)))
    rows = written(with_text_counts(digested, drop=("text",)), "text-counts")
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return with_later_copy(rows, "digest").join(marks, "doc_id", "left")


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interactions of five filters over all documents, for each source and order."""
    judged = judged_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
    return filter_interactions(judged, failures() | {"E": F.col("later_copy")}, "source",
                               {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})
