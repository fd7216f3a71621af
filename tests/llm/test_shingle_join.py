"""Linked documents against a comparison of all pairs, on made-up texts with many edits."""

import random

import pytest

from picforge.llm import shingle_join
from picforge.llm.components import connected_components


def shingles(text, size):
    words = [w for w in (text or "").translate({c: " " for c in range(9, 14)}).split(" ") if w]
    words = ["".join(c.lower() if c.isascii() else c for c in w) for w in words]
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def brute_force(texts, size, percent):
    sets, root = [shingles(t, size) for t in texts], list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if a and 100 * common >= percent * (len(a) + len(sets[j]) - common) and sets[j]:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in range(len(texts))}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_equals_all_pairs(documents, odd_texts, size, percent, monkeypatch):
    monkeypatch.setattr(shingle_join, "PART_SETS", 8)
    monkeypatch.setattr(shingle_join, "PART_SHINGLES", 20_000)
    rng = random.Random(size)
    texts = list(odd_texts)
    passage = [f"p{i}" for i in range(60)]
    for family in range(40):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([3, 9, 12, 25, 60, 200, 900]))]
        if family % 3 == 0:
            words += passage
        for _ in range(rng.choice([1, 2, 3, 30])):
            texts.append(edited(rng, words, rng.randrange(1 + len(words) // 25)))
    texts += [texts[-1].upper(), texts[-1].replace(" ", "\n")] * 3
    rng.shuffle(texts)
    rows = shingle_join.document_groups(documents(texts), shingle_join.Similarity(size, percent)).collect()
    want = brute_force(texts, size, percent)
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want
    assert len({c for _, c in want.values()}) < 0.8 * len(texts)


def test_crowded_group_is_spread(documents, monkeypatch):
    """A family whose texts drift apart: most are linked only through others, some not at all."""
    monkeypatch.setattr(shingle_join, "PART_SETS", 20)
    tasks, within = [], shingle_join.links_within

    def recorded(dealt, similar, *task):
        tasks.append(dealt.groupBy(*task).count().agg({"count": "max"}).first()[0])
        return within(dealt, similar, *task)

    monkeypatch.setattr(shingle_join, "links_within", recorded)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(120)]
    texts = [edited(rng, words, 1) for _ in range(200)]
    for _ in range(100):
        words = edited(rng, words, rng.choice([1, 1, 4])).split(" ")
        texts.append(" ".join(words))
    rows = shingle_join.document_groups(documents(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(texts, 3, 90)
    assert len(tasks) == 2 and max(tasks) < 100


def test_components_of_long_paths(spark):
    rng = random.Random(1)
    names = rng.sample(range(-5000, 5000), 600)
    edges = [(names[i], names[i + 1]) for i in range(599) if i % 200 != 199]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = {n: min(names[i // 200 * 200:i // 200 * 200 + 200]) for i, n in enumerate(names)}
    assert {r.node: r.root for r in found} == want and len(found) == 600


def test_a_repeated_id_keeps_its_own_texts(spark):
    texts = {c: " ".join(f"{c}{i}" for i in range(40)) for c in "abc"}      # made up for the test
    rows = [(1, "a"), (2, "a"), (2, "b"), (2, "b"), (3, "c"), (4, "c"), (None, "a")]
    docs = spark.createDataFrame([(i, texts[c], 0) for i, c in rows], "doc_id long, text string, set_key int")
    kept = shingle_join.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"][0]) for r in kept.collect()) == [
        (0, "a"), (1, "a"), (2, "b"), (3, "c")]


def test_empty_table(documents):
    assert shingle_join.document_groups(documents([])).collect() == []
    assert sorted(r.component_id for r in shingle_join.document_groups(documents([None, ""])).collect()) == [0, 1]
