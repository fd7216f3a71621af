"""Tree search against the full product matrix."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from picforge.llm import cover_tree


def expected(rows, every, k):
    found = set()
    for i, v in rows:
        if i % every == 0:
            scores = sorted((-int(np.dot(v, w)), j) for j, w in rows if j != i)
            found |= {(i, r + 1, j, -s) for r, (s, j) in enumerate(scores[:k])}
    return found


@pytest.mark.parametrize("spread", [1, 30])
def test_equals_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(cover_tree, "LEAF", 16)
    rng = np.random.default_rng(spread)
    centres = rng.integers(-60, 60, (8, 6))
    rows = [(i, (centres[i % 8] + rng.integers(-spread, spread + 1, 6)).tolist()) for i in range(700)]
    odd = [(1000, None), (1001, [1, None, 3, 4, 5, 6]), (1005, [1, 2]), (None, rows[0][1]), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    got = cover_tree.nearest_by_product(table, F.col("vec_id") % 5 == 0, 7, data_block=200,
                                        query_block=50).collect()
    # A vector that is too short goes on with zeros.
    assert {tuple(r) for r in got} == expected(rows + [(1005, [1, 2, 0, 0, 0, 0])], 5, 7)
    assert len(got) == 141 * 7


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1]), (1, [2])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in cover_tree.nearest_by_product(table, F.col("vec_id") == 0).collect()] == [
        (0, 1, 1, 2)]
    assert cover_tree.nearest_by_product(table.limit(0), F.lit(True)).collect() == []


def test_clustered_data_is_pruned(monkeypatch):
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 100, (40, 8)).round()
    data = np.repeat(centres, 50, axis=0) + rng.integers(-1, 2, (2000, 8))
    monkeypatch.setattr(cover_tree, "LEAF", 50)
    compared = []
    partition = np.partition
    monkeypatch.setattr(np, "partition", lambda a, *r, **k: compared.append(a.size) or partition(a, *r, **k))
    cover_tree.best_products(data, np.arange(2000), data, np.arange(2000), 5)
    assert sum(compared) < 0.25 * 2000 * 2000
