"""Exact nearest vectors by inner product: trees over queries and data, searched together."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from picforge.llm.tables import bound_batches, read

NEIGHBOURS = 20
LEAF = 512               # vectors compared at once
CHILDREN = 32            # of one node, at most
# Vectors in one task: its block of data and its group of queries.
DATA_BLOCK, QUERY_BLOCK = 16_384, 8_192


class CoverTree:
    """Nested balls over the rows of a matrix.

    A node's children are centres spread over it, each at least as far from
    the others as it lies from its own rows, until half the node's radius is
    reached or it has ``CHILDREN`` of them.  ``rows`` lists the matrix rows so
    that each node holds a slice of it; ``radius`` is the exact distance of a
    node's furthest row from its centre.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.rows = vectors, np.arange(len(vectors))
        self.slices: list[tuple[int, int]] = []
        self.centres: list[np.ndarray] = []
        self.radius: list[float] = []
        self.children: list[list[int]] = []
        self.parent: list[int] = []
        self._grow(0, len(vectors), -1)
        self.norm = [float(np.linalg.norm(c)) for c in self.centres]

    def _grow(self, start: int, end: int, parent: int) -> int:
        node, rows = len(self.slices), self.rows[start:end].copy()
        points = self.vectors[rows]
        centre = points[0]
        nearest = np.linalg.norm(points - centre, axis=1)
        self.slices.append((start, end))
        self.centres.append(centre)
        self.radius.append(float(nearest.max()))
        self.children.append([])
        self.parent.append(parent)
        if end - start <= LEAF or self.radius[node] == 0:
            return node
        owner, count = np.zeros(len(rows), int), 1
        while count < CHILDREN and nearest.max() > self.radius[node] / 2:
            away = np.linalg.norm(points - points[nearest.argmax()], axis=1)
            owner[away < nearest] = count
            nearest = np.minimum(nearest, away)
            count += 1
        order = np.lexsort((nearest, owner))             # each part's centre comes first
        self.rows[start:end] = rows[order]
        bounds = start + np.searchsorted(owner[order], np.arange(count + 1))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b > a:
                child = self._grow(a, b, node)
                self.children[node].append(child)
        return node


def best_products(queries: np.ndarray, own: np.ndarray, data: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the ``k`` best rows of ``data`` (``ids`` ascending): row and product.

    ``own`` is each query's id, whose rows are left out.  Missing results have
    row -1.  Pairs of nodes are visited best first; a pair is dropped when no
    product between its balls can reach the worst k-th best of its queries.
    """
    seek, held = CoverTree(queries), CoverTree(data)
    n = len(data)
    # Product and row in one number, so that ties go to the smaller id.
    step = float(1 << max(1, n - 1).bit_length())
    best = np.full((len(queries), k), -np.inf)
    worst = [-math.inf] * len(seek.slices)

    def limit(q: int, d: int) -> float:
        product = float(seek.centres[q] @ held.centres[d])
        return (product + seek.radius[q] * held.norm[d] + held.radius[d] * seek.norm[q]
                + seek.radius[q] * held.radius[d]) * (1 + 1e-12) + 1e-6

    def compare(q: int, d: int) -> None:
        (a, b), (c, e) = seek.slices[q], held.slices[d]
        rows, columns = seek.rows[a:b], held.rows[c:e]
        keys = (queries[rows] @ data[columns].T) * step - columns
        keys[own[rows][:, None] == ids[columns][None, :]] = -np.inf
        together = np.concatenate([best[rows], keys], axis=1)
        best[rows] = -np.partition(-together, k - 1, axis=1)[:, :k]
        lowest = best[rows].min()
        worst[q] = math.ceil(lowest / step) if lowest > -np.inf else -math.inf
        while (q := seek.parent[q]) >= 0:
            worst[q] = min(worst[c] for c in seek.children[q])

    pairs = [(0, 0)]
    while pairs:
        q, d = pairs.pop()
        if limit(q, d) < worst[q]:
            continue
        below_q, below_d = seek.children[q], held.children[d]
        if not below_q and not below_d:
            compare(q, d)
        elif below_q and (not below_d or seek.radius[q] >= held.radius[d]):
            pairs += sorted(((c, d) for c in below_q), key=lambda p: limit(*p))
        else:
            pairs += sorted(((q, c) for c in below_d), key=lambda p: limit(*p))
    best = -np.sort(-best, axis=1)
    found = np.isfinite(best)
    product = np.where(found, np.ceil(np.where(found, best, 0) / step), 0).astype(np.int64)
    row = np.where(found, product * step - np.where(found, best, 0), -1).astype(np.int64)
    return row, product


def nearest_by_product(vectors: DataFrame, queries: Column, k: int = NEIGHBOURS,
                       vec_id: str = "vec_id", vector: str = "vector",
                       data_block: int = DATA_BLOCK, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row that ``queries`` selects.

    ``vector`` holds whole numbers.  Every query meets every row with another
    id, block by block; blocks are dealt by a hash and have a bounded size.
    Ties go to the smaller id.  Rows with a null id or vector or with a null
    component take no part; a vector shorter than others counts as if it went
    on with zeros; rows that repeat both id and vector count once.
    """
    bound_batches(vectors.sparkSession)
    rows = (vectors.select(F.col(vec_id).cast("long").alias("id"),
                           F.col(vector).cast("array<double>").alias("v"), queries.alias("asks"))
            .where("id is not null and v is not null and not exists(v, x -> x is null)").distinct())
    found = rows.agg(F.max(F.size("v")).alias("size"), F.count("*").alias("n"),
                     F.count_if("asks").alias("asking")).first()
    missing = F.array_repeat(F.lit(0.0), F.lit(found["size"] or 0) - F.size("v"))
    rows = rows.withColumn("v", F.concat("v", missing))
    blocks = max(1, math.ceil(found["n"] / data_block))
    groups = max(1, math.ceil(found["asking"] / query_block))
    place = F.xxhash64("id", "v")
    held = rows.select("id", "v", F.pmod(place, F.lit(blocks)).cast("int").alias("block"),
                       F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    asked = rows.where("asks").select(
        "id", "v", F.pmod(place, F.lit(groups)).cast("int").alias("group"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def matrix(table: pa.Table) -> np.ndarray:
        values = table["v"].combine_chunks().flatten().to_numpy()
        return values.reshape(len(table), -1)

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        names = ["query", "query_id", "vec_id", "score"]
        if not len(asked) or not len(held):
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        held = held.sort_by("id")
        own, ids = asked["id"].to_numpy(), held["id"].to_numpy()
        row, score = best_products(matrix(asked), own, matrix(held), ids, k)
        query = np.repeat(np.arange(len(own)), k)[row.ravel() >= 0]
        keys = asked["key"].to_numpy()
        return pa.Table.from_arrays([pa.array(x) for x in (
            keys[query], own[query], ids[row[row >= 0]], score[row >= 0])], names)

    asked = asked.withColumn("key", F.xxhash64("id", "v"))
    found = (asked.groupBy("group", "block").cogroup(held.groupBy("group", "block"))
             .applyInArrow(search, "query long, query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str, every: int = 20,
                       k: int = NEIGHBOURS) -> DataFrame:
    """Neighbours of every twentieth embedding among all, on vectors rounded to 1/64."""
    table = read(spark, tables_dir, "embeddings")
    component = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(component, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    whole = F.transform(component, lambda x: F.floor(x * 64))
    vectors = table.where(finite).select("vec_id", whole.alias("vector"))
    return nearest_by_product(vectors, F.col("vec_id") % every == 0, k)
