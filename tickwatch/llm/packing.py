"""Packing of tokenised documents into training sequences of a fixed length.

Documents are tokenised where they are read and only the lengths of their
pieces are shuffled. Every document belongs to one of many random groups of a
bounded size, and each group is packed on its own by first-fit decreasing. A
tournament tree over the free space of the group's sequences finds the first
one with room in logarithmic time.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.rows import map_texts
from tickwatch.session import stage
from tickwatch.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
# Pieces that one task packs together: enough for little padding, small enough for any executor.
GROUP_PIECES = 20_000

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


class FirstFit:
    """A tournament tree of free space: each inner node holds the largest space below it."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(bins - 1, 1).bit_length()
        self.space = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Put ``size`` into the first bin with room and return that bin."""
        space, node = self.space, 1
        while node < self.leaves:
            node *= 2
            if space[node] < size:
                node += 1
        used = node - self.leaves
        space[node] -= size
        while node > 1:
            node //= 2
            space[node] = max(space[2 * node], space[2 * node + 1])
        return used


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each piece, bins numbered from 0."""
    order = np.argsort(-lengths, kind="stable")
    tree = FirstFit(len(lengths), capacity)
    bins = np.empty(len(lengths), np.int64)
    for i, size in zip(order.tolist(), lengths[order].tolist()):
        bins[i] = tree.place(size)
    return bins


def tokenise(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row for each piece of at most ``capacity`` tokens, without the tokens themselves."""

    def cut(batches):
        from tickwatch.llm import bpe
        from tickwatch.llm.rows import slices

        encoder, end = bpe.load(vocabulary), END_OF_DOCUMENT.to_bytes(4, "little")
        for rows, texts in slices(batches):
            out = []
            for doc_id, ids in zip(rows.column(0).to_pylist(), encoder.encode(texts)):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    part = ids[4 * start:4 * (start + capacity)]
                    out.append((doc_id, start, len(part) // 4, zlib.crc32(part), total))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in zip(*out)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return map_texts(docs.select("doc_id", "text"), cut, PIECES)


def pack(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, seed: int = 17,
         group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Pieces of all documents with their sequence and offset in it.

    Columns: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.
    A text's tokens are those of the vocabulary at ``vocabulary`` plus an end
    token; a null or empty text is the end token alone. A document longer than
    ``capacity`` fills whole sequences and its rest is packed with others. Null
    ids and repeated rows are packed like any other row, each row on its own.
    Columns other than doc_id and text are ignored; an empty table gives none.
    """
    pieces = stage(tokenise(docs, vocabulary, capacity), "packing-pieces")
    groups = max(1, -(-pieces.count() // group_pieces))
    # Row numbers of a written table do not change when a task is repeated.
    group = F.pmod(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()), F.lit(groups)).cast("int")

    def fill(key: tuple, rows: pa.Table) -> pa.Table:
        from tickwatch.llm.packing import first_fit_decreasing

        # A fixed order makes a repeated task give the same sequences.
        rows = rows.drop_columns(["grp"]).sort_by([(c, "ascending") for c in ("doc_id", "start", "ids_crc32")])
        bins = first_fit_decreasing(rows["length"].to_numpy(), capacity)
        order = np.argsort(bins, kind="stable")
        rows, bins = rows.take(order), bins[order]
        lengths = rows["length"].to_numpy()
        before = np.cumsum(lengths) - lengths
        first = np.r_[True, np.diff(bins) != 0]
        return (rows.append_column("sequence_id", pa.array((key[0].as_py() << 32) + bins))
                .append_column("offset", pa.array(before - before[first][np.cumsum(first) - 1])))

    return (pieces.withColumn("grp", group).groupBy("grp")
            .applyInArrow(fill, f"{PIECES}, sequence_id bigint, offset bigint"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The ``documents`` table packed into sequences of 2,048 tokens.

    ``tokenizers`` is the folder of vocabulary files, by default the
    environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(read_table(spark, folder, "documents"), path)
