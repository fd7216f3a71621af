"""Quality rules: documents whose characters or common words are unlike any language."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from picforge.llm.tables import column, in_arrow, map_column, read, written

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
# Character classes, by UTF-8 byte; the bytes after a character's first count nothing.
CLASSES = ["lower", "upper", "digit", "space", "pause", "symbol", "sign", "beyond", "inside"]


def _class_of_byte() -> np.ndarray:
    kinds = np.full(256, CLASSES.index("sign"), np.uint8)
    for byte in range(128):
        letter = chr(byte)
        if letter.islower():
            kinds[byte] = CLASSES.index("lower")
        elif letter.isupper():
            kinds[byte] = CLASSES.index("upper")
        elif letter.isdigit():
            kinds[byte] = CLASSES.index("digit")
        elif letter in SPACES:
            kinds[byte] = CLASSES.index("space")
        elif letter in ".,;:'\"?-()":
            kinds[byte] = CLASSES.index("pause")
        elif letter in SYMBOLS:
            kinds[byte] = CLASSES.index("symbol")
    kinds[128:192] = CLASSES.index("inside")
    kinds[192:] = CLASSES.index("beyond")
    return kinds


CLASS_OF_BYTE = _class_of_byte()
COUNTED = len(CLASSES) - 1

# Words that stand for a language: its most frequent ones.
COMMON_WORDS = 100
# Distinct words that a task adds up before it passes them on.
HELD_WORDS = 300_000
# Documents shorter than this are not compared: their histograms are too coarse.
LEAST_CHARS, LEAST_WORDS = 200, 50
# Greatest share of words in repeated windows, in hundredths.
MOST_REPEATED = 50
# Groups of sources whose histograms are compared to find a language's own.
GROUPS = 16
# Greatest sum of both Jensen-Shannon distances (each 0 to 1) from the nearest language.
DISTANCE_LIMIT = 0.66


class References(NamedTuple):
    """Histograms of each language: character classes, and common words with all others."""

    classes: np.ndarray                # language x class
    words: dict[bytes, int]            # common word of any language -> column
    shares: np.ndarray                 # language x (word columns, then all other words)


def class_shares(data: bytes) -> np.ndarray:
    counts = np.bincount(CLASS_OF_BYTE[np.frombuffer(data, np.uint8)], minlength=COUNTED + 1)
    return counts[:COUNTED] / max(1, counts[:COUNTED].sum())


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of ``p`` from each row of ``q``."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=-1)
        right = np.where(q > 0, q * np.log2(q / middle), 0).sum(axis=-1)
    return np.sqrt(np.maximum((left + right) / 2, 0))


def repeated_words(words: list[bytes], span: int = 3) -> int:
    """Words inside windows of ``span`` words that occur twice or more."""
    windows = list(zip(*(words[i:] for i in range(span))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    total = end = 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            total += i + span - max(end, i)
            end = i + span
    return total


def repeated_lines(text: str) -> int:
    """Lines with a word in them that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def typical(sums: Column, documents: Column, half: Column) -> Column:
    """Weighted median over the groups of ``sums`` per document.

    A group weighs as the root of its number of documents: one large source
    cannot outvote the others, nor can a few tiny ones outvote a large one.
    """
    points = F.filter(F.zip_with(sums, documents, lambda total, n: F.struct(
        F.try_divide(total, n).alias("mean"), F.sqrt(n).alias("weight"))), lambda p: p["weight"] > 0)

    def middle(ranked: Column) -> Column:
        return F.aggregate(
            ranked, F.struct(F.lit(0.0).alias("weight"), F.lit(0.0).alias("mean")),
            lambda done, p: F.when(done["weight"] >= half, done).otherwise(F.struct(
                (done["weight"] + p["weight"]).alias("weight"), p["mean"].alias("mean"))),
            lambda done: done["mean"])

    return (middle(F.array_sort(points)) + middle(F.sort_array(points, asc=False))) / 2


def language_references(docs: DataFrame, text: str = "text", language: str = "lang",
                        common_words: int = COMMON_WORDS, source: str = "source") -> References:
    """Histograms of each language over its documents that pass the base rules.

    The documents of a language fall into ``GROUPS`` groups, each source into
    one (without a column ``source``, each distinct text).  A reference is the
    median of its groups' histograms, so that a source full of junk does not
    shape it, however many documents it has.  Tasks add up their own documents
    first; the driver receives the classes and the ``common_words`` most
    frequent words of each language only.
    """
    schema = T.StructType([
        T.StructField("language", T.StringType()), T.StructField("group", T.IntegerType()),
        T.StructField("word", T.BinaryType()), T.StructField("class", T.IntegerType()),
        T.StructField("share", T.DoubleType())])
    types = [pa.string(), pa.int32(), pa.binary(), pa.int32(), pa.float64()]

    def rows_of(classes: dict, words: dict) -> list[pa.Array]:
        rows = [(*key, None, i, float(x)) for key, total in classes.items()
                for i, x in enumerate(total)]
        rows += [(*key, word, None, x) for key, shares in words.items()
                 for word, x in shares.items()]
        return [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(types), types)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        classes: dict = defaultdict(lambda: np.zeros(COUNTED))
        words: dict = defaultdict(lambda: defaultdict(float))
        for batch in batches:
            for value, *key in zip(*[c.to_pylist() for c in batch.columns]):
                data = (value or "").encode()
                found = data.split()
                n = len(found)
                if (n < LEAST_WORDS or len(data) < LEAST_CHARS
                        or 100 * repeated_words(found) > MOST_REPEATED * n):
                    continue
                classes[*key] += class_shares(data)
                shares = words[*key]
                weight = 1 / n
                for word, times in Counter(data.lower().split()).items():
                    shares[word] += times * weight
            if sum(map(len, words.values())) > HELD_WORDS:
                yield rows_of(classes, words)
                classes.clear()
                words.clear()
        yield rows_of(classes, words)

    group = F.pmod(F.xxhash64(column(source if source in docs.columns else text)), F.lit(GROUPS))
    parts = in_arrow(docs.select(column(text), F.coalesce(column(language), F.lit("")),
                                 group.cast("int")), run, schema)
    sums = F.array(*[F.sum(F.when(F.col("group") == i, F.col("share")).otherwise(0.0))
                     for i in range(GROUPS)])
    summed = written(parts.groupBy("language", "word", "class").agg(sums.alias("sums")), "histograms")
    # Each document's class shares add up to one.  One row for each language.
    sizes = summed.where("word is null").groupBy("language").agg(
        F.array(*[F.sum(F.col("sums")[i]) for i in range(GROUPS)]).alias("documents"))
    sizes = sizes.withColumn("half", F.aggregate("documents", F.lit(0.0),
                                                 lambda total, n: total + F.sqrt(n)) / 2)
    # Most words are rare: missing from groups of over half the weight, their median is zero.
    present = sum((F.when(F.col("sums")[i] > 0, F.sqrt(F.col("documents")[i])).otherwise(0.0)
                   for i in range(GROUPS)), F.lit(0.0))
    shares = summed.join(F.broadcast(sizes), "language").where(present >= F.col("half") * 0.999).select(
        "language", "word", "class", typical(F.col("sums"), F.col("documents"), F.col("half"))
        .alias("share")).where("share > 0")
    by_share = Window.partitionBy("language", F.isnull("word")).orderBy(F.desc("share"), "word")
    top = (shares.withColumn("place", F.row_number().over(by_share))
           .where(F.col("place") <= max(common_words, COUNTED)).collect())
    languages = {name: i for i, name in enumerate(sorted({r["language"] for r in top}))}
    common = sorted({bytes(r["word"]) for r in top
                     if r["word"] is not None and r["place"] <= common_words})
    words = {word: i for i, word in enumerate(common)}
    classes = np.zeros((len(languages), COUNTED))
    shares = np.zeros((len(languages), len(words) + 1))
    for r in top:
        row = languages[r["language"]]
        if r["word"] is None:
            classes[row, r["class"]] = r["share"]
        elif bytes(r["word"]) in words:
            shares[row, words[bytes(r["word"])]] = r["share"]
    # Medians need not add up to one.
    shares[:, -1] = np.maximum(0, 1 - shares[:, :-1].sum(axis=1))
    return References(classes / classes.sum(axis=1, keepdims=True), words,
                      shares / shares.sum(axis=1, keepdims=True))


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def with_quality(docs: DataFrame, references: References, text: str = "text",
                 distance_limit: float = DISTANCE_LIMIT) -> DataFrame:
    """Judge each whole text; adds counts, distances, ``base_failed`` and ``kept``.

    A text fails at once with under 50 words or if more than half of its
    words lie in repeated windows of three.  Others are kept if the histogram
    of their character classes and that of their common words are, taken
    together, near those of some language.  Texts under the least length are not compared.
    A null text has no words; repeated rows are judged alike.
    """
    fields = [T.StructField(name, T.LongType()) for name in MEASURES] + [
        T.StructField("class_distance", T.DoubleType()),
        T.StructField("word_distance", T.DoubleType())]

    def start():
        common, columns = references.words.keys(), references.words

        def measure(value: str | None) -> tuple:
            value = value or ""
            data = value.encode()
            words = data.split()
            n = len(words)
            found = [n, len(value) - sum(map(value.count, SPACES)), sum(map(value.count, SYMBOLS)),
                     repeated_lines(value), repeated_words(words)]
            if n < LEAST_WORDS or len(data) < LEAST_CHARS or not len(references.classes):
                return *found, None, None
            shares = np.zeros(len(columns) + 1)
            counted = Counter(data.lower().split())
            for word in common & counted.keys():
                shares[columns[word]] = counted[word] / n
            shares[-1] = 1 - shares.sum()
            apart = np.array([distance(class_shares(data), references.classes),
                              distance(shares, references.shares)])
            return (*found, *apart[:, apart.sum(axis=0).argmin()].tolist())     # of one language

        return lambda texts: (list(map(list, zip(*map(measure, texts.to_pylist()))))
                              if len(texts) else [[]] * len(fields))

    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
    near = F.coalesce(F.col("class_distance") + F.col("word_distance"),
                      F.lit(0.0)) <= distance_limit
    return (map_column(docs, text, fields, start, drop=["base_failed", "kept"])
            .withColumn("base_failed", failed).withColumn("kept", ~failed & near))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, judged against the languages of the same corpus."""
    docs = read(spark, tables_dir, "documents")
    references = language_references(docs)
    return with_quality(docs.select("doc_id", "text"), references).select(
        "doc_id", *MEASURES, "base_failed", "kept", "class_distance", "word_distance")
