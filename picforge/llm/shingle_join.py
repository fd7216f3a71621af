"""Similarity join of documents on the Jaccard similarity of their word n-grams.

Exact copies share one set of shingles and count as one node.  Three steps
link the others without comparing all pairs:

1. Each set takes probes: the sums of small random parts of it.  Two sets of
   the required similarity differ so little that some of their probes agree.
   With 48 probes, two sets just at the limit fail to meet with a chance of
   about one in a hundred thousand, closer ones practically never.
2. Sets that meet, directly or through others, form candidate groups.  Texts
   that merely share a passage or common phrases do not meet.
3. Inside a group, an inverted index answers T-occurrence queries, and the
   links found are exact.  A crowded group is dealt over many tasks; a few of
   its sets go to all of them, so that most members are joined at once, and
   only the others are compared with the whole group.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Callable
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from picforge.llm.components import connected_components
from picforge.llm.tables import (BROADCAST_ROWS, bound_batches, column, map_column, read, renamed,
                                 small_or_not, written)

PROBES = 48
# Sets and their shingles that are compared at once; larger candidate groups are split.
PART_SETS, PART_SHINGLES = 256, 4_000_000
LEADERS = 4              # sets of a split group that all its parts hold


class Similarity(NamedTuple):
    """Words in a shingle and the least similarity of linked texts, in hundredths."""

    words: int = 3
    percent: int = 90

    def linked(self, common: int, a: int, b: int) -> bool:
        return 100 * common >= self.percent * (a + b - common)

    def least_common(self, size: int) -> int:
        """Shingles that any linked text shares with one of ``size`` shingles."""
        return -(-self.percent * size // 100)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text as 64-bit hashes.

    Words are cut at ASCII white space and A to Z are lowered.  A text with
    fewer words has all of them as its one shingle, a text without words none.
    """
    texts = pc.fill_null(texts, "")
    for space in "\t\n\v\f\r":
        texts = pc.replace_substring(texts, space, " ")
    lists = pc.split_pattern(texts, " ")
    coded = lists.flatten().dictionary_encode()
    values = coded.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(v.lower()) for v in values), np.uint64, len(values))
    codes = coded.indices.to_numpy()
    real = np.fromiter(map(len, values), np.int64, len(values))[codes] > 0
    ends = np.concatenate([[0], np.cumsum(real)])[lists.offsets.to_numpy()]
    stream = hashes[codes[real]]
    rolled = np.zeros(max(0, len(stream) - words + 1), np.uint64)
    for k in range(words):
        rolled = mixed(rolled + stream[k:k + len(rolled)])
    sets = []
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(rolled[a:b - words + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for word in stream[a:b]:
                whole = mixed(np.array([whole + word], np.uint64))[0]
            sets.append(np.array([whole], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def set_key(shingles: np.ndarray) -> int | None:
    """One number for the whole set; equal for texts with equal shingles."""
    if not len(shingles):
        return None
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def probes_of(shingles: np.ndarray, similar: Similarity, probes: int = PROBES) -> list[int]:
    """Sums of random parts of the set, under the sizes of its own and the next band.

    Linked sets lie in the same band of sizes or in neighbouring ones.  Within
    a band the number of parts follows from how many shingles may differ, so
    that a fair share of the parts is untouched.  Parts with few shingles say
    little and are left out, by the same rule for all sets of the band.
    """
    n, ratio = len(shingles), 100.1 / similar.percent
    if n < similar.percent / (100 - similar.percent):
        return []                       # one other shingle is already too much
    own = int(math.log(n) / math.log(ratio))
    found: list[int] = []
    for band in (own, own + 1):
        largest = ratio ** (band + 1)
        differing = 2 * largest * (100 - similar.percent) / (100 + similar.percent)
        parts = max(2, math.ceil(0.7 * differing))
        least = int(min(4, max(1, largest / ratio ** 2 / (2 * parts))))
        for turn in range(-(-probes // parts)):
            scrambled = mixed(shingles + np.uint64(turn * 1_000_003 + band))
            part = (scrambled % np.uint64(parts)).astype(np.int64)
            low = np.bincount(part, (scrambled >> np.uint64(32)).astype(float), parts)
            high = np.bincount(part, (scrambled & np.uint64(0xFFFFFFFF)).astype(float), parts)
            filled = np.bincount(part, minlength=parts) >= least
            filled[probes - turn * parts:] = False
            name = np.flatnonzero(filled).astype(np.uint64) + np.uint64((turn * 8191 + band) << 32)
            value = mixed(low[filled].astype(np.uint64) + mixed(high[filled].astype(np.uint64) + name))
            found += value.view(np.int64).tolist()
    return found


def shingle_fields(similar: Similarity, sets: bool = False, probes: bool = False,
                   ) -> tuple[list[T.StructField], Callable]:
    """Columns about the shingles of a text, for ``map_column``."""
    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("set_key", T.LongType())]
    if sets or probes:
        fields.append(T.StructField("values", T.ArrayType(T.LongType())))

    def start():
        def compute(texts: pa.Array) -> list:
            found = shingle_sets(texts, similar.words)
            columns = [[len(s) for s in found], [set_key(s) for s in found]]
            if sets:
                flat = np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)
                bounds = np.concatenate([[0], np.cumsum(columns[0])]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat)))
            elif probes:
                columns.append([probes_of(s, similar) for s in found])
            return columns
        return compute

    return fields, start


class ShingleIndex:
    """Inverted lists over some sets, for T-occurrence queries."""

    def __init__(self, sets: list[np.ndarray], similar: Similarity):
        self.sets, self.similar = sets, similar
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        flat = np.concatenate(sets)
        order = np.argsort(flat, kind="stable")
        values, starts = np.unique(flat[order], return_index=True)
        self.values, self.owners = values, owner[order]
        self.bounds = np.append(starts, len(flat))

    def linked_to(self, query: int) -> list[int]:
        """Sets similar enough to the given one, itself left out.

        The longest inverted lists are set aside, as many as a linked set could
        have missed in the short ones.  The short lists are merged on a heap;
        sets that occur there often enough are looked up in the long lists by
        binary search until they reach the required overlap or cannot.
        """
        similar, own = self.similar, self.sets[query]
        at = np.searchsorted(self.values, own)
        lists = sorted(((int(self.bounds[i]), int(self.bounds[i + 1])) for i in at),
                       key=lambda ab: ab[1] - ab[0])
        least = similar.least_common(len(own))
        short = lists[:len(own) - least + 1]
        long = [self.owners[a:b].tolist() for a, b in lists[len(short):]]
        merged = heapq.merge(*(self.owners[a:b].tolist() for a, b in short if b - a > 1))
        found = []
        for other, hits in groupby(merged):
            if other == query:
                continue
            size = len(self.sets[other])
            if size < least or len(own) < similar.least_common(size):
                continue
            common, left = sum(1 for _ in hits), len(long)
            need = -(-similar.percent * (len(own) + size) // (100 + similar.percent))
            for owners in long:
                if common >= need or common + left < need:
                    break
                spot = bisect_left(owners, other)
                common += spot < len(owners) and owners[spot] == other
                left -= 1
            if common >= need:
                found.append(other)
        return found


def linked_groups(sets: list[np.ndarray], similar: Similarity, known: list[int]) -> list[int]:
    """For each set the first set of its component; sets with equal ``known`` are in one.

    Sets outside the largest component are queried until none is left, so
    every link between components is found from one of its ends; a large
    family of copies takes a few queries and not one for each member.
    """
    first: dict[int, int] = {}
    root = [first.setdefault(label, i) for i, label in enumerate(known)]
    size, asked = np.bincount(root, minlength=len(sets)).tolist(), [False] * len(sets)
    index = ShingleIndex(sets, similar)

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    largest, more = size.index(max(size)), True
    while more:
        more = False
        for i in range(len(sets)):
            if asked[i] or find(i) == largest:
                continue
            asked[i] = more = True
            for other in index.linked_to(i):
                a, b = sorted((find(i), find(other)))
                if a != b:
                    root[b] = a
                    size[a] += size[b]
            top, largest = find(i), find(largest)
            if size[top] > size[largest]:
                largest = top
    return [find(i) for i in range(len(sets))]


def parts_of(sets: Column, shingles: Column) -> Column:
    """Parts to make of so many sets with so many shingles."""
    return F.greatest(F.ceil(sets / PART_SETS), F.ceil(shingles / PART_SHINGLES)).cast("int")


def links_within(dealt: DataFrame, similar: Similarity, *task: str) -> DataFrame:
    """Search the sets of each ``task`` for links.

    Returns every set with its number of shingles, the least set of its
    component (``root``) and the least leader there (``leader``, may be null).
    """
    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("set_key")
        keys, values = table["set_key"].to_numpy(), table["values"].combine_chunks()
        flat, ends = values.values.to_numpy().view(np.uint64), values.offsets.to_numpy()
        found = linked_groups([flat[a:b] for a, b in zip(ends[:-1], ends[1:])], similar,
                              table["known"].to_pylist())
        leader: dict[int, int] = {}
        for i in np.flatnonzero(table["leads"].to_numpy()).tolist():
            leader.setdefault(found[i], int(keys[i]))
        return pa.table({"group": table["group"], "set_key": keys, "n": np.diff(ends).astype(np.int64),
                         "root": keys[np.array(found)],
                         "leader": pa.array([leader.get(r) for r in found], pa.int64())})

    return dealt.select(*task, "set_key", "values", "known", "leads").groupBy(*task).applyInArrow(
        link, "group long, set_key long, n long, root long, leader long")


def links_across(sets: DataFrame, links: DataFrame, crowded: DataFrame, similar: Similarity) -> DataFrame:
    """Links between the parts of crowded groups.

    In each group, the sets joined to its most frequent leader are in one
    component and need no search among themselves.  All others meet every part.
    """
    within = links.join(crowded.select("group", "parts"), "group")
    main = (within.groupBy("group", "leader").count().where("leader is not null")
            .groupBy("group").agg(F.max_by("leader", "count").alias("main")))
    joined = F.coalesce(F.col("leader") == F.col("main"), F.lit(False))
    members = written(within.join(F.broadcast(main) if crowded.count() <= BROADCAST_ROWS else main, "group")
                      .dropDuplicates(["set_key"]).withColumn("open", ~joined)
                      .select("group", "set_key", "n", "parts", "open",
                              F.when(joined, F.col("main")).otherwise(F.col("root")).alias("known")),
                      "members")
    blocks = written(members.where("open").groupBy("group").agg(
        parts_of(F.count("*"), F.sum("n")).alias("blocks")), "blocks")
    part = F.pmod(F.xxhash64("set_key"), "parts").cast("int")
    block = F.pmod(F.xxhash64("set_key", F.lit(1)), "blocks").cast("int")
    held = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                       lambda i: F.struct(i.alias("i"), part.alias("j")))
    asks = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                       lambda j: F.struct(block.alias("i"), j.alias("j")))
    dealt = (sets.join(members.join(small_or_not(blocks), "group").drop("group"), "set_key")
             .withColumn("at", F.explode(F.when(F.col("open"), F.array_union(held, asks)).otherwise(held)))
             .select("group", "at.i", "at.j", "set_key", "values", "known", F.lit(False).alias("leads")))
    return links_within(dealt, similar, "group", "i", "j")


def set_components(docs: DataFrame, sketches: DataFrame, similar: Similarity,
                   text: str = "text") -> DataFrame:
    """``set_key`` and ``root``, for all shingle sets linked to another one.

    ``sketches`` holds each document's ``set_key`` and its probes (``values``).
    """
    bound_batches(docs.sparkSession)
    probes = sketches.select("set_key", F.explode("values").alias("probe"))
    met = written(probes.groupBy("probe").agg(F.min("set_key").alias("hub"),
                                              F.max("set_key").alias("last"))
                  .where("hub <> last").select("probe", "hub"), "probes")
    pairs = probes.join(small_or_not(met), "probe").where("set_key <> hub")
    groups = written(connected_components(pairs.select(F.col("set_key").alias("a"),
                                                       F.col("hub").alias("b")))
                     .select(F.col("node").alias("set_key"), F.col("root").alias("group")), "groups")

    fields, start = shingle_fields(similar, sets=True)
    sets = written(map_column(docs.select(text), text, fields, start, drop=[text])
                   .join(small_or_not(groups), "set_key")
                   .groupBy("set_key").agg(F.first("group").alias("group"),
                                           F.first("values").alias("values")), "sets")
    leaders = F.array(*[F.min_by("set_key", F.xxhash64("set_key", F.lit(k))) for k in range(LEADERS)])
    crowded = written(sets.groupBy("group").agg(
        parts_of(F.count("*"), F.sum(F.size("values"))).alias("parts"), leaders.alias("leaders"))
        .where("parts > 1"), "crowded")
    everywhere = F.coalesce(F.array_contains("leaders", F.col("set_key")), F.lit(False))
    own = F.coalesce(F.pmod(F.xxhash64("set_key"), "parts").cast("int"), F.lit(0))
    dealt = (sets.join(small_or_not(crowded), "group", "left").withColumn("leads", everywhere)
             .withColumn("part", F.explode(F.when(F.col("leads"), F.sequence(F.lit(0), F.col("parts") - 1))
                                           .otherwise(F.array(own))))
             .withColumn("known", F.col("set_key")))
    links = written(links_within(dealt, similar, "group", "part"), "links")
    if not crowded.isEmpty():
        links = links.unionByName(written(links_across(sets, links, crowded, similar), "links"))
    edges = links.select(F.col("set_key").alias("a"), F.col("root").alias("b"))
    return connected_components(edges).select(F.col("node").alias("set_key"), "root")


def document_groups(docs: DataFrame, similar: Similarity = Similarity(), doc_id: str = "doc_id",
                    text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Each document's number of shingles and the smallest id that links reach from it.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, a row for each row
    of ``docs``.  Documents without words (null texts too) are linked with
    nothing and keep their own id.  Rows with a null id take part; a group
    without any id has a null ``component_id``.  ``keep`` may add ``set_key``,
    equal for texts with equal shingles.
    """
    fields, start = shingle_fields(similar, probes=True)
    sketches = written(map_column(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                                  "text", fields, start, drop=["text"]), "sketches")
    linked = set_components(docs, sketches, similar, text)
    first = written(sketches.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")), "copies")
    first = first.join(linked, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    several = written(first.groupBy("root").agg(F.min("first").alias("component_id"),
                                                F.sum("copies").alias("n")).where("n > 1"), "roots")
    # Only sets with a copy or a link need a label other than their own id.
    labels = written(first.join(small_or_not(several), "root").select("set_key", "component_id"),
                     "labels")
    return sketches.join(small_or_not(labels), "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), *keep)


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents: nine tenths of their 3-word shingles agree."""
    return document_groups(read(spark, tables_dir, "documents").select("doc_id", "text"))


def without_near_copies(docs: DataFrame, similar: Similarity = Similarity(5, 80),
                        doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of each linked group, the one with the smallest id.

    Where an id repeats, each of its rows is judged by its own text; of rows
    that repeat id and text one stays.  Rows without an id stay.
    """
    docs, as_before = renamed(docs, [doc_id, text])
    groups = written(document_groups(docs, similar, doc_id, text, keep=("set_key",)), "documents")
    again = written(groups.where("doc_id is not null").groupBy(F.col("doc_id").alias("__id")).count()
                    .where("count > 1").select("__id"), "repeated")
    others = written(groups.where("doc_id <> component_id").select(
        F.col("doc_id").alias("__other"), F.col("set_key").alias("__set")).distinct(), "removed")
    others = small_or_not(others)
    if again.isEmpty():
        return as_before(docs.join(others, docs[doc_id] == others["__other"], "left_anti"))
    again = small_or_not(again)
    fields, start = shingle_fields(similar)
    several = docs.join(again, docs[doc_id] == again["__id"], "left_semi").dropDuplicates([doc_id, text])
    several = map_column(several.withColumn("__text", column(text)), "__text", fields, start, drop=["__text"])
    once = docs.join(again, docs[doc_id] == again["__id"], "left_anti")
    return as_before(once.join(others, once[doc_id] == others["__other"], "left_anti")).unionByName(
        as_before(several.join(others, (several[doc_id] == others["__other"])
                               & (several["set_key"] == others["__set"]), "left_anti")))
