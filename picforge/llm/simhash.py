"""Near copies by SimHash: fingerprints that differ in a few bits are linked.

A text's fingerprint has a bit set where more than half of its shingles' hashes
have it set, so texts that share most shingles differ in few bits.  Links are
found without comparing all pairs:

1. The 64 bits are cut into ``distance`` + 2 blocks.  Two linked fingerprints
   differ in at most ``distance`` blocks, so at least two blocks are equal:
   fingerprints are joined on every two blocks and then compared bit by bit.
2. Where more fingerprints share two blocks than there are ways to leave out
   ``distance`` of their other bits, they are grouped by what each way leaves.
   A group's members are links of each other, so naming the least one is
   enough.  The work stays in proportion to the fingerprints, however many of
   them lie close together.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from picforge.llm.components import connected_components
from picforge.llm.tables import column, map_column, read, small_or_not, written

WORDS = 3
DISTANCE = 2
SEED = 42
# Hashes whose bits are counted at once, so that a long text needs little memory.
COUNTED_AT_ONCE = 1 << 16


def signed(bits: int) -> int:
    """64 bits as the whole number that Spark stores for them."""
    return bits - (1 << 64) if bits >> 63 else bits


def fingerprint(text: bytes, words: int = WORDS) -> int:
    """The SimHash of one text; zero if it has no words.

    A to Z are lowered and words end at ASCII white space.  A text with fewer
    than ``words`` words has all of them as its one shingle.
    """
    found = text.lower().split()
    if not found:
        return 0
    runs = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    n = max(1, len(found) - words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), ">u8", n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, COUNTED_AT_ONCE):
        part = hashes[start:start + COUNTED_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return signed(int.from_bytes(np.packbits(2 * ones > n).tobytes()))


def with_fingerprint(docs: DataFrame, words: int = WORDS, text: str = "text",
                     drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the column ``fingerprint``, a long; a null text counts as empty."""
    def start():
        def compute(texts: pa.Array) -> list:
            values = pc.fill_null(texts, "").cast(pa.binary()).to_pylist()
            return [[fingerprint(v, words) for v in values]]
        return compute
    return map_column(docs, text, [T.StructField("fingerprint", T.LongType())], start, drop=drop)


def equal_blocks(distance: int) -> list[int]:
    """Masks of every two of the ``distance`` + 2 blocks."""
    cuts = [64 * i // (distance + 2) for i in range(distance + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def left_out(mask: int, distance: int) -> list[int]:
    """Masks of all ways to leave out ``distance`` bits outside ``mask``."""
    free = [1 << i for i in range(64) if not mask >> i & 1]
    return [sum(bits) for bits in combinations(free, distance)]


def near_fingerprints(prints: DataFrame, distance: int = DISTANCE,
                      crowded: int | None = None) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``distance`` bits apart.

    ``prints`` is a written table of distinct values in ``fingerprint``.  Where
    more than ``crowded`` of them share two blocks (default: twice the ways to
    leave bits out, from where on that is less work), every link is still
    joined to the others through the least fingerprint of a group.
    """
    masks = equal_blocks(distance)
    ways = [left_out(m, distance) for m in masks]
    crowded = crowded or 2 * max(map(len, ways))
    keys = F.array(*[F.struct(F.lit(i).alias("blocks"),
                              F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("bits"))
                     for i, m in enumerate(masks)])
    dealt = prints.select("fingerprint", F.inline(keys))
    shared = written(dealt.groupBy("blocks", "bits").agg(F.count("*").alias("n")).where("n > 1"),
                     "blocks")
    met = written(dealt.join(small_or_not(shared), ["blocks", "bits"]), "met")

    few = met.where(F.col("n") <= crowded).drop("n")
    other = few.withColumnRenamed("fingerprint", "other")
    close = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= distance
    pairs = few.join(other, (few["blocks"] == other["blocks"]) & (few["bits"] == other["bits"])
                     & (few["fingerprint"] < other["other"]) & close)
    links = pairs.select(F.col("fingerprint").alias("a"), F.col("other").alias("b"))
    many = met.where(F.col("n") > crowded)
    if many.isEmpty():
        return links
    ways_here = F.lit(None).cast("array<long>")
    for i, w in enumerate(ways):
        ways_here = F.when(F.col("blocks") == i, F.lit([signed(x) for x in w]).cast("array<long>")
                           ).otherwise(ways_here)
    rest = F.col("fingerprint").bitwiseAND(F.bitwise_not("way"))
    # At most 2 ** distance different fingerprints agree in all bits but these.
    groups = many.select("fingerprint", F.explode(ways_here).alias("way")).groupBy(
        "way", rest.alias("rest")).agg(F.collect_set("fingerprint").alias("all")).where("size(all) > 1")
    return links.unionByName(groups.select(F.array_min("all").alias("a"), F.explode("all").alias("b"))
                             .where("a <> b"))


def simhash_groups(docs: DataFrame, words: int = WORDS, distance: int = DISTANCE,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's fingerprint and the smallest id that links reach from it.

    Returns ``doc_id``, ``fingerprint`` (a long) and ``component_id``, a row for
    each row of ``docs``.  Documents without words, null texts too, have the
    fingerprint zero and are linked like any other.  Rows with a null id take
    part; a group without any id has a null ``component_id``.
    """
    plain = docs.select(column(doc_id).alias("doc_id"), column(text).alias("text"))
    sketches = written(with_fingerprint(plain, words, drop=("text",)), "fingerprints")
    prints = written(sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")), "prints")
    links = written(near_fingerprints(prints, distance), "near")
    linked = connected_components(links).withColumnRenamed("node", "fingerprint")
    prints = prints.join(linked, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    prints = written(prints, "rooted")
    several = written(prints.groupBy("root").agg(F.min("first").alias("component_id"),
                                                 F.sum("copies").alias("n")).where("n > 1"), "roots")
    # Only fingerprints with a copy or a link need a label other than their own id.
    labels = written(prints.join(small_or_not(several), "root").select("fingerprint", "component_id"),
                     "labels")
    return sketches.join(small_or_not(labels), "fingerprint", "left").select(
        "doc_id", "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id"))


def fingerprinted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their fingerprint in hexadecimal digits and their group of near copies."""
    groups = simhash_groups(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
