"""Fingerprints and their links against plain Python."""

import random
import re

import xxhash

from picforge.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^ \t\n\v\f\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance):
    """The smallest index linked to each fingerprint, all pairs compared."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= distance:
                a_root, b_root = sorted((find(i), find(j)))
                root[b_root] = a_root
    return [find(i) for i in range(len(prints))]


def test_fingerprints(odd_texts):
    for text in odd_texts:
        want = simhash.signed(plain_fingerprint(text))
        assert simhash.fingerprint((text or "").encode()) == want, text


def test_counting_in_parts_changes_nothing(monkeypatch):
    text = " ".join(str(i * i % 97) for i in range(3000)).encode()
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "COUNTED_AT_ONCE", 100)
    assert simhash.fingerprint(text) == whole


def test_groups_equal_all_pairs(spark, documents, odd_texts):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = list(odd_texts)
    for _ in range(40):
        base = [rng.choice(words) for _ in range(200)]
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            copy[rng.randrange(200)] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += texts[25:40]
    want = components([plain_fingerprint(t) for t in texts], 2)
    got = {r["doc_id"]: r for r in simhash.simhash_groups(documents(texts)).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == want
    assert len(set(want)) < len(texts) - 30          # near copies are there to be found


def test_crowded_blocks_lose_no_link(spark):
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(6)]
    prints = sorted({c ^ sum(1 << rng.randrange(9) * 7 for _ in range(rng.randint(0, 4)))
                     for c in centres for _ in range(60)})
    table = spark.createDataFrame([(simhash.signed(p),) for p in prints], "fingerprint long")
    values = [simhash.signed(p) for p in prints]
    for distance in (1, 2):
        want = components(prints, distance)
        for crowded in (3, None):
            links = simhash.near_fingerprints(table, distance, crowded).collect()
            assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= distance for a, b in links)
            root = list(range(len(prints)))
            for _ in root:
                for a, b in links:
                    i, j = values.index(a), values.index(b)
                    root[i] = root[j] = min(root[i], root[j])
                if root == want:
                    break
            assert root == want


def test_odd_tables(spark):
    schema = "doc_id long, text string, fingerprint string, root int"
    rows = [(None, "a b c", "x", 1), (5, "a b c", "x", 1), (5, None, "x", 1), (7, "", "y", 2)]
    got = simhash.simhash_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in got) == [(0, 5), (5, 5), (5, 5), (7, 5)]
    assert simhash.simhash_groups(spark.createDataFrame([], schema)).count() == 0
