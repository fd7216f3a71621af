"""Toxicity scores from a weighted lexicon learned from labelled documents."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from picforge.llm.tables import column, in_arrow, map_column, read, written

# Labelled documents that the lexicon is learned from, at most.
TRAINING_ROWS = 20_000
# Word beginnings of these lengths are candidate terms; stems catch derived words.
STEM_LENGTHS = (4, 5, 6, 7)
# Least log-likelihood ratio of a term, and how many terms the lexicon may have.
LEAST_EVIDENCE, LEXICON_SIZE = 10.0, 5_000
# Share of the toxic examples that a term must occur in; one text's copies cannot make a term.
LEAST_SHARE = 0.01
THRESHOLD = 0.7
# Harmless phrases that contain a term.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "idiot proof", "sore loser")


def _folding() -> dict[int, str | None]:
    """Character by character: accents off, look-alikes and digits to the letter meant.

    One, l and i look alike and become the same letter.  Signs and white space
    become spaces; invisible characters go.
    """
    table: dict[int, str | None] = {c: " " for c in range(128) if not chr(c).isalnum()}
    for c in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00), *range(0xFF21, 0xFF5B)):
        table[c] = unicodedata.normalize("NFKD", chr(c))[0].lower()
    table |= {c: None for c in (0xAD, *range(0x200B, 0x2010), *range(0x300, 0x370), 0xFEFF)}
    same = dict(zip("0134578@$l" "аеорсухіјѕԁһ" "αεορτνκι", "oieastbasi" "aeopcyxijsdh" "aeoptvki"))
    return table | {ord(c): letter for c, letter in same.items()} | {ord("i"): "i"}


FOLDING = _folding()


def folded(text: str) -> str:
    """The text as its words' letters, a space before and after each word."""
    plain = text.lower().translate(FOLDING)
    return " " + " ".join(plain.replace("l", "i").split()) + " "


class Lexicon(NamedTuple):
    """Weights by folded word beginning, and the curve from density to score."""

    weights: dict[str, float]
    slope: float
    offset: float
    exceptions: tuple[str, ...] = EXCEPTIONS


def density_of(lexicon: Lexicon):
    """A function from a text to the weight of its terms for each hundred words.

    An Aho-Corasick automaton finds terms and exception phrases in one pass.
    A word counts once, by its heaviest term, and not inside an exception.
    """
    import ahocorasick

    found = ahocorasick.Automaton()
    for stem, weight in lexicon.weights.items():
        found.add_word(" " + stem, (len(stem), weight))
    for phrase in lexicon.exceptions if lexicon.weights else ():
        phrase = folded(phrase)[:-1]
        found.add_word(phrase, (len(phrase) - 1, None))
    found.make_automaton()

    def density(text: str | None) -> float:
        if not text or not lexicon.weights:
            return 0.0
        plain = folded(text)
        words: dict[int, float] = {}
        harmless: list[tuple[int, int]] = []
        for end, (length, weight) in found.iter(plain):
            start = end - length + 1
            if weight is None:
                harmless.append((start, end))
            else:
                words[start] = max(weight, words.get(start, 0.0))
        for start, end in harmless:
            for at in [w for w in words if start <= w <= end]:
                del words[at]
        return 100 * sum(words.values()) / (plain.count(" ") + 20)

    return density


def training_labels(labels: DataFrame, chosen: Column, rows: int = TRAINING_ROWS) -> DataFrame:
    """Up to ``rows`` labelled documents among those ``chosen``, drawn by a hash of their id.

    A document labelled more than once is toxic if any of its labels says so.
    """
    return (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & chosen)
            .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))


def learn_lexicon(docs: DataFrame, labels: DataFrame, text: str = "text") -> Lexicon:
    """Learn weighted terms and the score curve from ``labels`` (``doc_id``, ``toxic``).

    ``labels`` must be a bounded set of rows (see ``training_labels``); it is
    sent to every task.  Without toxic and clean examples the lexicon is empty.
    """
    # Written, because the terms and the curve are both learned from it.
    sample = written(docs.select("doc_id", column(text).alias("text"))
                     .join(F.broadcast(labels), "doc_id").dropDuplicates(["text", "toxic"]), "examples")
    schema = T.StructType([T.StructField("stem", T.StringType()),
                           T.StructField("toxic", T.LongType()), T.StructField("all", T.LongType())])

    def stems(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        for batch in batches:
            counts = (Counter(), Counter())
            for value, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = set(folded(value or "").split())
                own = {w[:k] for w in words for k in STEM_LENGTHS if len(w) >= k}
                own.add("")                                   # counts the documents
                counts[toxic].update(own)
            every = list(counts[0].keys() | counts[1].keys())
            yield [pa.array(every, pa.string()), pa.array([counts[1][s] for s in every], pa.int64()),
                   pa.array([counts[0][s] + counts[1][s] for s in every], pa.int64())]

    counted = in_arrow(sample.select("text", "toxic"), stems, schema).groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("all").alias("all")).where("toxic >= 3")
    total = counted.where("stem = ''").first()
    if total is None or total["toxic"] == total["all"]:
        return Lexicon({}, 0.0, -3.0)
    usual = total["toxic"] / total["all"]
    share, clean = F.col("toxic") / F.col("all"), F.col("all") - F.col("toxic")
    evidence = (F.col("toxic") * F.log(share / usual)
                + F.when(clean > 0, clean * F.log((1 - share) / (1 - usual))).otherwise(0.0))
    terms = (counted.where((F.col("stem") != "") & (share > usual)
                            & (F.col("toxic") >= LEAST_SHARE * total["toxic"]))
             .withColumn("evidence", evidence).where(F.col("evidence") >= LEAST_EVIDENCE)
             .orderBy(F.desc("evidence"), "stem").limit(LEXICON_SIZE).collect())
    odds = math.log(usual / (1 - usual))
    weights: dict[str, float] = {}
    for r in sorted(terms, key=lambda r: (len(r["stem"]), r["stem"])):
        weight = math.log((r["toxic"] + usual) / (r["all"] - r["toxic"] + 1 - usual)) - odds
        shorter = max((weights.get(r["stem"][:k], 0.0) for k in range(1, len(r["stem"]))), default=0)
        if weight > 0 and weight > shorter * 1.05:
            weights[r["stem"]] = weight
    lexicon = Lexicon(weights, 0.0, 0.0)
    examples = with_density(sample, lexicon).select("density", "toxic").toPandas()
    return lexicon._replace(**score_curve(examples["density"].to_numpy(float),
                                          examples["toxic"].to_numpy(float)))


def score_curve(density: np.ndarray, toxic: np.ndarray) -> dict[str, float]:
    """Logistic regression of the label on the logarithm of the density."""
    x = np.column_stack([np.log1p(density), np.ones(len(density))])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        gradient = x.T @ (toxic - p) - 0.1 * beta
        curvature = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return {"slope": float(beta[0]), "offset": float(beta[1])}


def with_density(docs: DataFrame, lexicon: Lexicon, text: str = "text",
                 name: str = "density") -> DataFrame:
    def start():
        density = density_of(lexicon)
        return lambda texts: [[density(t) for t in texts.to_pylist()]]

    return map_column(docs.withColumn("__toxic_text", column(text)), "__toxic_text",
                      [T.StructField(name, T.DoubleType())], start, drop=["__toxic_text"])


def with_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text",
                  name: str = "score") -> DataFrame:
    """Add a score from 0 to 1 for each whole text; null and empty texts have no terms."""
    linear = lexicon.slope * F.log1p("__density") + lexicon.offset
    return with_density(docs, lexicon, text, "__density").withColumn(
        name, 1 / (1 + F.exp(-linear))).drop("__density")


def held_out(doc_id: Column) -> Column:
    """A third of all documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str,
                      threshold: float = THRESHOLD) -> DataFrame:
    """Toxicity of every document by a lexicon learned from two thirds of the labels."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    labels = training_labels(read(spark, tables_dir, "labels"), ~held_out(F.col("doc_id")))
    scored = with_toxicity(docs, learn_lexicon(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
