"""Cutting batches of texts into pieces that tokenize alone, each distinct piece once.

Byte-level split patterns attach a single space to the word after it, so a
text may be cut before every space that stands alone without changing a token.
Most pieces repeat; work is done once per distinct piece and spread over its
occurrences with array operations.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

V = TypeVar("V")


class Pieces(NamedTuple):
    values: list[str]      # distinct pieces
    codes: np.ndarray      # index into values, text after text
    bounds: np.ndarray     # text i has codes[bounds[i]:bounds[i + 1]]


def cut_at_spaces(texts: pa.Array, whole: tuple[str, ...] = ()) -> Pieces:
    """Cut each text before its spaces; a null text counts as empty.

    Texts with two spaces in a row, or with one of the strings in ``whole``,
    stay in one piece: their tokens may reach across a cut.
    """
    texts = pc.fill_null(texts, "")
    uncut = pc.match_substring(texts, "  ")
    for mark in whole:
        uncut = pc.or_(uncut, pc.match_substring(texts, mark))
    kept_whole = np.flatnonzero(uncut.to_numpy(zero_copy_only=False))
    long_texts = texts.take(pa.array(kept_whole)).to_pylist()
    lists = pc.split_pattern(pc.if_else(uncut, "", texts), " ")
    bounds = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    words = coded.dictionary.to_pylist()
    starts = bounds[:-1]
    # Only the first piece of a text has no space before it.
    first, which = np.unique(codes[starts], return_inverse=True)
    codes[starts] = len(words) + which
    codes[starts[kept_whole]] = len(words) + len(first) + np.arange(len(kept_whole))
    return Pieces([" " + w for w in words] + [words[i] for i in first] + long_texts,
                  codes, bounds)


class Remembered(Generic[V]):
    """Results by piece, kept for short pieces until ``limit`` of them are held."""

    def __init__(self, compute: Callable[[list[str]], list[V]], limit: int = 250_000):
        self.compute, self.limit, self.known = compute, limit, {}

    def __call__(self, pieces: list[str]) -> list[V]:
        get = self.known.get
        found = [get(p) for p in pieces]
        missing = [i for i, v in enumerate(found) if v is None]
        if missing:
            new = self.compute([pieces[i] for i in missing])
            for i, value in zip(missing, new):
                found[i] = value
                if len(pieces[i]) <= 40 and len(self.known) < self.limit:
                    self.known[pieces[i]] = value
        return found


def gather(values: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Concatenate the rows ``codes`` of a ragged array given by its flat values and lengths."""
    starts = np.cumsum(lengths) - lengths
    taken = lengths[codes]
    ends = np.cumsum(taken)
    index = np.arange(ends[-1] if len(ends) else 0, dtype=np.int64)
    index += np.repeat(starts[codes] - (ends - taken), taken)
    return values[index]


def joined_ids(found: list[bytes], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and how many each text has.

    ``found`` holds each distinct piece's ids as 32-bit little-endian integers.
    """
    lengths = np.fromiter((len(f) // 4 for f in found), np.int64, len(found))
    ids = gather(np.frombuffer(b"".join(found), "<u4"), lengths, pieces.codes)
    per_text = np.add.reduceat(lengths[pieces.codes], pieces.bounds[:-1]) if len(
        pieces.bounds) > 1 else np.zeros(0, np.int64)
    return ids, per_text
