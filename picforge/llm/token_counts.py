"""Token counts under a BPE vocabulary with word ends, without building the tokens."""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from picforge.llm.packing import tokenizer_file
from picforge.llm.pieces import Remembered, cut_at_spaces
from picforge.llm.tables import column, map_column, read

TOKEN_LIMIT = 2048
NO_RANK = np.iinfo(np.int64).max


class WordMerges:
    """The merges of a vocabulary file as sorted arrays, looked up by symbol pair."""

    def __init__(self, path: str):
        import regex

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        end = spec["model"]["end_of_word_suffix"]
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split).findall
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.cut_special = regex.compile("|".join(map(regex.escape, self.special))).split
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {b: chr(b) for b in printable}
        letters |= {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
        self.inner = np.array([vocab[letters[b]] for b in range(256)], np.int64)
        self.last = np.array([vocab[letters[b] + end] for b in range(256)], np.int64)
        self.width = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)

    def count(self, words: list[bytes]) -> np.ndarray:
        """Symbols left of each word once no merge applies.

        All words lie in one flat array.  Each round finds the lowest-ranked
        pair of every word and merges all its occurrences there at once; words
        without a pair drop out.  A merge only makes pairs of higher rank, so
        this gives what one merge at a time gives.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(lengths)
        symbols = self.inner[data]
        symbols[ends - 1] = self.last[data[ends - 1]]
        left, active = lengths.copy(), np.flatnonzero(lengths > 1)
        word = np.repeat(np.arange(len(words)), lengths)
        inside = lengths[word] > 1
        symbols, word = symbols[inside], word[inside]
        while len(active):
            pair = symbols[:-1] * self.width + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            rank = np.where((self.keys[at] == pair) & (word[:-1] == word[1:]),
                            self.ranks[at], NO_RANK)
            rank = np.append(rank, NO_RANK)
            size = left[active]
            starts = np.cumsum(size) - size
            lowest = np.minimum.reduceat(rank, starts)
            chosen = (rank == np.repeat(lowest, size)) & (rank != NO_RANK)
            # In a run such as "aaaa" every second pair merges, from the left.
            spot = np.flatnonzero(chosen)
            new_run = np.append(True, np.diff(spot) > 1)
            run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(spot)), 0))
            spot = spot[(np.arange(len(spot)) - run_start) % 2 == 0]
            symbols[spot] = self.merged[rank[spot]]
            stays = np.ones(len(symbols), bool)
            stays[spot + 1] = False
            left -= np.bincount(word[spot], minlength=len(left))
            going = (lowest != NO_RANK) & (left[active] > 1)
            stays &= np.repeat(going, size)
            symbols, word, active = symbols[stays], word[stays], active[going]
        return left

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special string in a text is one token."""
        words: dict[bytes, int] = {}
        of_text: list[int] = []
        word_of: list[int] = []
        totals = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            parts = self.cut_special(text) if "<|" in text else [text]
            totals[i] = len(parts) - 1
            for part in parts:
                # Letters are lowered one at a time, without the rule for a final sigma.
                plain = part if part.isascii() else unicodedata.normalize(
                    "NFC", part).replace("Σ", "σ")
                for word in self.words(plain.lower()):
                    of_text.append(i)
                    word_of.append(words.setdefault(word.encode(), len(words)))
        if words:
            found = self.count(list(words))[np.array(word_of)]
            totals += np.bincount(np.array(of_text), found, len(texts)).astype(np.int64)
        return totals.tolist()


def with_token_counts(docs: DataFrame, tokenizer: str, text: str = "text",
                      name: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text; a null or empty text has none."""

    def start():
        remembered = Remembered(WordMerges(tokenizer).counts)

        def compute(texts: pa.Array) -> list:
            pieces = cut_at_spaces(texts)
            found = np.array(remembered(pieces.values), np.int64)
            return [pa.array(np.add.reduceat(found[pieces.codes], pieces.bounds[:-1])
                             if len(texts) else found)]

        return compute

    return map_column(docs, text, [T.StructField(name, T.LongType())], start)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer: str | None = None,
                          limit: int = TOKEN_LIMIT) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds ``limit`` tokens."""
    docs = read(spark, tables_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length(column("text")), F.lit(0)).cast("long")
        .alias("n_bytes"))
    counted = with_token_counts(docs, tokenizer or tokenizer_file("word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
