"""Byte-level BPE: whole texts to token ids and back to their bytes."""

from __future__ import annotations

import base64
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from picforge.llm.packing import BYTE_LEVEL_SPLIT, tokenizer_file
from picforge.llm.pieces import Remembered, cut_at_spaces, gather, joined_ids
from picforge.llm.tables import map_column, read


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their merge ranks, which are also their ids."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word.

    A segment tree over the byte positions holds, for every live token, the
    rank of its union with the next one; its root is the leftmost pair of the
    lowest rank.  A merge removes one position and changes the pairs of at
    most two, each in logarithmic time, so very long words stay cheap.
    """
    known = ranks.get(word)
    if known is not None:
        return [known]
    n = len(word)
    size = 1 << (n - 1).bit_length()
    none = len(ranks) * size + size
    get = ranks.get
    absent = none // size
    tree = [none] * (2 * size)
    for i in range(n - 1):
        rank = get(word[i:i + 2])
        if rank is not None:
            tree[size + i] = rank * size + i
    for node in range(size - 1, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node] = a if a < b else b
    after = list(range(1, n + 2))
    before = list(range(-1, n))

    def put(at: int, value: int) -> None:
        node = size + at
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            if other < value:
                value = other
            node >>= 1
            if tree[node] == value:
                return
            tree[node] = value

    while tree[1] < none:
        i = tree[1] % size
        gone = after[i]
        end = after[gone]
        after[i] = end
        before[end] = i
        put(gone, none)
        rank = get(word[i:after[end]], absent) if end < n else absent
        put(i, rank * size + i if rank < absent else none)
        if i:
            p = before[i]
            rank = get(word[p:end], absent)
            put(p, rank * size + p if rank < absent else none)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[word[i:after[i]]])
        i = after[i]
    return ids


def encoder(ranks_file: str) -> Callable[[pa.Array], pa.Array]:
    """A function from texts to arrays of token ids."""
    import regex

    ranks = read_ranks(ranks_file)
    words = regex.compile(BYTE_LEVEL_SPLIT).findall
    known: dict[str, bytes] = {}

    def encode(word: str) -> bytes:
        ids = known.get(word)
        if ids is None:
            ids = np.array(merge_bytes(word.encode(), ranks), "<u4").tobytes()
            if len(word) <= 40 and len(known) < 250_000:
                known[word] = ids
        return ids

    remembered = Remembered(
        lambda texts: [b"".join(map(encode, words(t))) for t in texts], limit=150_000)

    def compute(texts: pa.Array) -> pa.Array:
        pieces = cut_at_spaces(texts)
        ids, counts = joined_ids(remembered(pieces.values), pieces)
        bounds = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids.astype(np.int32)))

    return compute


def decoder(ranks_file: str) -> Callable[[pa.Array], pa.Array]:
    """A function from arrays of token ids to the bytes they stand for."""
    tokens = [token for token, _ in sorted(read_ranks(ranks_file).items(), key=lambda x: x[1])]
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    data = np.frombuffer(b"".join(tokens), np.uint8)

    def compute(arrays: pa.Array) -> pa.Array:
        flat = arrays.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        counts = pc.fill_null(pc.list_value_length(arrays), 0).to_numpy()
        ends = np.concatenate([[0], np.cumsum(lengths[flat])])
        bounds = ends[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(arrays), [
            None, pa.py_buffer(bounds), pa.py_buffer(gather(data, lengths, flat))])

    return compute


IDS = T.ArrayType(T.IntegerType())


def with_token_ids(docs: DataFrame, ranks_file: str, text: str = "text",
                   name: str = "ids") -> DataFrame:
    """Add the ids of each whole text as an array; a null or empty text has an empty one."""

    def start():
        encode = encoder(ranks_file)
        return lambda texts: [encode(texts)]

    return map_column(docs, text, [T.StructField(name, IDS)], start)


def with_decoded_bytes(docs: DataFrame, ranks_file: str, ids: str = "ids",
                       name: str = "decoded") -> DataFrame:
    """Add the bytes that each array of ids stands for; null or empty arrays give no bytes."""

    def start():
        decode = decoder(ranks_file)
        return lambda arrays: [decode(arrays)]

    return map_column(docs, ids, [T.StructField(name, T.BinaryType())], start)


def with_round_trip(docs: DataFrame, ranks_file: str, text: str = "text", ids: str = "ids",
                    decoded: str = "decoded") -> DataFrame:
    """``with_token_ids`` and ``with_decoded_bytes`` in one pass through Python."""

    def start():
        encode, decode = encoder(ranks_file), decoder(ranks_file)

        def compute(texts: pa.Array) -> list[pa.Array]:
            found = encode(texts)
            return [found, decode(found)]

        return compute

    return map_column(docs, text, [T.StructField(ids, IDS), T.StructField(decoded, T.BinaryType())],
                      start, drop=[text])


def encoded_documents(spark: SparkSession, tables_dir: str,
                      ranks_file: str | None = None) -> DataFrame:
    """Encode every document and decode it again, with digests of the ids and of the bytes."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    done = with_round_trip(docs, ranks_file or tokenizer_file("byte_bpe_50k.tiktoken"))
    return done.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
