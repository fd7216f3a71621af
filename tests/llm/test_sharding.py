"""Shards hold every row once, in equal numbers and in random order."""

from collections import Counter

from picforge.llm import sharding


def test_every_row_has_one_slot(documents, odd_texts):
    texts = odd_texts + ["copy"] * 400 + [f"text {i}" for i in range(601)]
    docs = documents(texts).selectExpr("doc_id div 2 as doc_id", "text", "'x' as Shard", "doc_id n")
    rows = sharding.shuffled_shards(docs, 7, bucket_bytes=9000).collect()
    assert sorted(r.n for r in rows) == list(range(len(texts)))
    assert all(r.text == texts[r.n] for r in rows)
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))


def test_order_is_random_and_repeatable(documents):
    docs = documents([str(i) for i in range(3000)]).repartition(5, "doc_id")
    orders = [[r.doc_id for r in sharding.shuffled_shards(docs, 1, seed, 4000).orderBy("slot")
               .collect()] for seed in (1, 1, 2)]
    assert orders[0] == orders[1] != orders[2]
    rising = sum(a < b for a, b in zip(orders[0], orders[0][1:]))
    assert 1350 < rising < 1650


def test_null_texts_fill_buckets_too(documents, monkeypatch):
    sizes = []
    save = sharding.written

    def noted(df, purpose):
        out = save(df, purpose)
        if purpose == "offsets":
            sizes.append(out.count())
        return out
    monkeypatch.setattr(sharding, "written", noted)
    rows = sharding.shuffled_shards(documents([None] * 1000), 3, bucket_bytes=6400).collect()
    assert len(rows) == 1000 and sizes == [10]


def test_empty_table(documents):
    assert sharding.shuffled_shards(documents([])).collect() == []
