"""Packing documents into token windows of fixed size with little padding."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from picforge.llm.pieces import Remembered, cut_at_spaces, joined_ids
from picforge.llm.tables import bound_batches, column, in_arrow, other_columns, read, written

WINDOW = 1024
# Pieces that one task packs.  Blocks this large leave next to no padding, and
# their ids (a few hundred per piece) fit a worker's memory.
BLOCK_PIECES = 50_000


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_encoder(path: str):
    """A function from texts to their token ids, as packed 32-bit integers.

    Ordinary texts are encoded from the file's vocabulary taken as merge
    ranks, which gives the ids of the ``tokenizers`` library several times
    faster.  Texts that hold one of the file's special strings go to that
    library itself.  Returns the function and those special strings.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import tiktoken
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_file(path)
    special = tuple(t.content for t in tokenizer.get_added_tokens_decoder().values())
    printable = set(range(33, 127)) | set(range(161, 173)) | set(range(174, 256))
    shifted = iter(range(256, 512))
    as_byte = {chr(b) if b in printable else chr(next(shifted)): b for b in range(256)}
    assert set(as_byte) == set(pre_tokenizers.ByteLevel.alphabet())
    ranks = {bytes(as_byte[c] for c in token): i
             for token, i in tokenizer.get_vocab(with_added_tokens=False).items()
             if token not in special}
    encode = tiktoken.Encoding("vocabulary", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks,
                               special_tokens={}).encode_ordinary

    def ids(texts: list[str]) -> list[bytes]:
        return [np.array(tokenizer.encode(t, add_special_tokens=False).ids
                         if any(s in t for s in special) else encode(t), "<u4").tobytes()
                for t in texts]

    return ids, special


# The split pattern of byte-level vocabularies: contractions, words, numbers,
# other signs, each with one space before it, and runs of white space.
BYTE_LEVEL_SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                    r"""|\s+(?!\S)|\s+""")


def token_pieces(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = 0,
                 text: str = "text") -> DataFrame:
    """Tokenize each document, end it with ``end_id`` and cut it into pieces.

    Every document gives full windows of ``window`` ids and one shorter rest,
    if any.  Columns: those of ``docs`` without the text, then ``start`` (ids
    before the piece), ``length``, ``ids`` (packed 32-bit little-endian
    integers) and ``doc_tokens``.  A null or empty text gives one piece with
    the end id alone; repeated rows give repeated pieces.
    """
    made = [T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType())]
    kept = other_columns(docs, [text] + [f.name for f in made])
    schema = T.StructType([docs.schema[c] for c in kept] + made)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        encode, special = piece_encoder(tokenizer)
        remembered = Remembered(encode)
        for batch in batches:
            pieces = cut_at_spaces(batch.column(len(kept)), special)
            ids, tokens = joined_ids(remembered(pieces.values), pieces)
            ids = np.insert(ids, np.cumsum(tokens), end_id).astype("<u4")
            tokens = tokens + 1
            parts = -(-tokens // window)
            doc = np.repeat(np.arange(len(tokens)), parts)
            part = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)
            start = part * window
            length = np.minimum(tokens[doc] - start, window)
            bounds = np.concatenate([[0], np.cumsum(length) * 4]).astype(np.int32)
            packed = pa.Array.from_buffers(
                pa.binary(), len(doc), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
            same = batch.select(range(len(kept))).take(pa.array(doc))
            yield same.columns + [pa.array(start), pa.array(length), packed,
                                  pa.array(tokens[doc])]

    return in_arrow(docs.select(*[column(c) for c in kept], column(text)), run, schema)


class OpenWindows:
    """Windows with room left, found by the tightest sufficient room.

    A segment tree over the possible rooms counts the open windows in each
    range; a search climbs to the first range with a window and descends in it.
    """

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._change(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, window) with the least room of at least ``length``."""
        count, node = self.count, length + self.size
        while not count[node]:
            while node & 1:          # a right child: nothing larger under its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node *= 2
            if not count[node]:
                node += 1
        room = node - self.size
        self._change(room, -1)
        return room, self.windows[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += by
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The window and offset of each piece, longest pieces first, ties in given order."""
    order = np.argsort(-lengths, kind="stable")
    window, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_windows = OpenWindows(capacity)
    opened = 0
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        room, chosen = open_windows.take_tightest(length) or (capacity, opened)
        opened += chosen == opened
        window[i], offset[i] = chosen, capacity - room
        if room > length:
            open_windows.add(room - length, chosen)
    return window, offset


def pack_best_fit(pieces: DataFrame, capacity: int = WINDOW,
                  block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Place pieces (column ``length``, 1 to ``capacity``) into windows.

    Adds ``sequence_id`` and ``offset``; other columns, such as the ids, stay.
    Full windows need no search.  The rest is dealt at random into blocks that
    one task each packs by best fit decreasing.  A sequence has the id of the
    piece that it starts with.
    """
    bound_batches(pieces.sparkSession)
    kept = other_columns(pieces, ["sequence_id", "offset"])
    numbered = written(pieces.select(*[column(c) for c in kept],
                                     F.monotonically_increasing_id().alias("__piece")), "pieces")
    full = F.col("length") >= capacity
    rest = numbered.where(~full)
    blocks = max(1, math.ceil(rest.count() / block_pieces))
    schema = T.StructType([T.StructField(f"c{i}", pieces.schema[c].dataType)
                           for i, c in enumerate(kept)] + [
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def pack(block: pa.Table) -> pa.Table:
        block = block.sort_by("piece")
        piece = block["piece"].to_numpy()
        window, offset = best_fit_decreasing(block["length"].to_numpy(), capacity)
        first = np.empty(len(piece), np.int64)
        first[window[offset == 0]] = piece[offset == 0]
        return pa.Table.from_arrays(
            block.columns[: len(kept)] + [pa.array(first[window]), pa.array(offset)], schema.names)

    dealt = rest.select(*[column(c).alias(f"c{i}") for i, c in enumerate(kept)],
                        F.col("length").alias("length"), F.col("__piece").alias("piece"),
                        F.pmod(F.xxhash64("__piece"), F.lit(blocks)).alias("block"))
    packed = dealt.groupBy("block").applyInArrow(pack, schema).toDF(
        *kept, "sequence_id", "offset")
    alone = numbered.where(full).select(*[column(c) for c in kept],
                                        F.col("__piece").alias("sequence_id"),
                                        F.lit(0).cast("long").alias("offset"))
    return alone.unionByName(packed)


def packed_documents(spark: SparkSession, tables_dir: str,
                     tokenizer: str | None = None) -> DataFrame:
    """All documents packed into windows of 1024 tokens: where each piece lies.

    ``ids_crc32`` is the checksum of the piece's ids, so that a reader of the
    packed sequences can check them.
    """
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    pieces = token_pieces(docs, tokenizer or tokenizer_file("byte_bpe_50k.json"))
    summed = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                           "doc_tokens")
    return pack_best_fit(summed)
