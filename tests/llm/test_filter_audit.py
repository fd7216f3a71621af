"""The audit of filters against applying them one after another.  Texts are made up for the tests."""

import random
import re
from itertools import permutations

import pyarrow as pa

from picforge.llm import filter_audit


def plain_counts(text):
    words = re.findall(r"[^ \t\n\v\f\r]+", text or "")
    return (len(words), len(set(words)), len(re.findall("[A-Z]", text or "")), len(text or ""),
            len(re.findall(r"[#$%&*|]", text or "")))


def test_text_counts(odd_texts):
    texts = odd_texts + ["#1 $ A|B ÄÖ", "", "A" * 5000]
    for part in (texts, texts[3:], [], [""], [None]):
        got = filter_audit.text_counts(pa.array(part, pa.string()))
        assert list(zip(*(c.tolist() for c in got))) == [plain_counts(t) for t in part]
    sliced = filter_audit.text_counts(pa.array(texts, pa.string())[5:9])
    assert list(zip(*(c.tolist() for c in sliced))) == [plain_counts(t) for t in texts[5:9]]


def applied(rows, labels):
    """Result rows by removing documents step by step in each order."""
    def fails(letter, row):
        doc_id, text, _ = row
        words, distinct, capitals, points, symbols = plain_counts(text)
        return {"A": words < 200, "B": 100 * distinct < 50 * words, "C": 100 * capitals > 2 * points,
                "D": symbols > 0,
                "E": any(o[0] < doc_id and (o[1] or "") == (text or "") for o in rows)}[letter]
    failing = {i: {f for f in "ABCDE" if fails(f, r)} for i, r in enumerate(rows)}
    found, shapley = {}, {}
    for part in {r[2] or "" for r in rows}:
        own = [i for i, r in enumerate(rows) if (r[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = set(own)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in failing[i]}
                marks = [labels.get(rows[i][0], (None, None)) for i in gone]
                found[part, order, step] = [
                    len(left) - len(gone), len(gone), sum(f in failing[i] for i in own) - len(gone),
                    sum(failing[i] == {f} for i in own), sum(q == 1 for q, _ in marks),
                    sum(t == 1 for _, t in marks)]
                shapley[part, f] = shapley.get((part, f), 0) + len(gone)
                left -= gone
    return {(*k, *v, shapley[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def test_interactions_equal_step_by_step(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(60):
        n = rng.choice([0, 3, 150, 250, 300])
        text = " ".join(rng.choice(words[:rng.choice([20, 300])]) for _ in range(n))
        text += rng.choice(["", "", " #", " | $", " ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 3])
        rows.append((i, rng.choice([text, text, None]), rng.choice(["web", "books", None, ""])))
    rows += [(100 + i, r[1], rng.choice(["web", "books"])) for i, r in enumerate(rows[:25])]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 110, 2)}
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, good int")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    result = filter_audit.filter_interactions(
        filter_audit.judged_documents(docs, marks),
        filter_audit.failures() | {"E": filter_audit.F.col("later_copy")}, "source",
        {"good_lost": filter_audit.F.col("good"), "toxic_lost": filter_audit.F.col("toxic")})
    assert result.columns == ["part", "filter_order", "step", "kept", "removed", "redundant",
                              "unique_fails", "good_lost", "toxic_lost", "shapley"]
    got = [tuple(r) for r in result.collect()]
    assert len(got) == 3 * 600 and set(got) == applied(rows, labels)


def test_rows_without_or_with_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a"), (2, "a"), (3, "b")], "doc_id long, digest string")
    got = sorted((r["doc_id"] or 0, r["later_copy"])
                 for r in filter_audit.with_later_copy(docs, "digest").collect())
    assert got == [(0, False), (1, False), (1, False), (2, True), (3, False)]
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.judged_documents(empty, labels).count() == 0
