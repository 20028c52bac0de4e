"""Pack documents into training sequences of a fixed length.

Each task packs the documents of its partition online by the sum-of-squares rule:
a level array counts the partly filled windows at every fill level, and a document
goes where it keeps the sum of the squared counts smallest, which leaves windows
that later documents are likely to complete.  A document longer than a window first
fills whole windows.  What is still open at the end is joined and cut anew, so at
most one sequence of a partition is padded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.spans import text_slices
from reelframe.llm.tables import table
from reelframe.llm.tokens import ENCODED_BYTES, default_tokenizer, encoder, with_end

LENGTH = 2048
END_ID = 1
# A piece of a document: its key, where it starts there, its ids, and the ids of the whole document.
Piece = tuple[int | None, int, np.ndarray, int]


class Packer:
    """Windows of one partition; full ones are handed out as lists of pieces."""

    def __init__(self, length: int):
        self.length = length
        self.levels = np.zeros(length + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(length)]

    def add(self, key: int | None, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Place a document; yields the windows that it completes."""
        whole = len(ids) - len(ids) % self.length
        for at in range(0, whole, self.length):
            yield [(key, at, ids[at : at + self.length], len(ids))]
        size = len(ids) - whole
        if not size:
            return
        # Growth of the sum of squares when a window at level h moves to h + size; full windows don't count.
        counts = self.levels[: self.length - size + 1]
        growth = 2 * (self.levels[size:] - counts) + 2
        growth[-1] = 1 - 2 * counts[-1]
        growth[counts == 0] = np.iinfo(np.int64).max
        growth[0] = 2 * self.levels[size] + 1  # a new window
        level = int(np.argmin(growth))
        window = self.open[level].pop() if level else []
        window.append((key, whole, ids[whole:], len(ids)))
        self.levels[level] -= level > 0
        if level + size == self.length:
            yield window
        else:
            self.open[level + size].append(window)
            self.levels[level + size] += 1

    def rest(self) -> Iterator[list[Piece]]:
        """Join what is still open and cut it into full windows; only the last can be short."""
        window: list[Piece] = []
        free = self.length
        for key, start, ids, total in (piece for level in self.open for w in level for piece in w):
            while len(ids):
                window.append((key, start, ids[:free], total))
                start, ids, free = start + len(window[-1][2]), ids[free:], free - len(window[-1][2])
                if not free:
                    yield window
                    window, free = [], self.length
        if window:
            yield window


SCHEMA = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"


def pack(documents: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Encode documents, append ``end_id`` to each and pack them into sequences of ``length`` ids.

    Returns one row per piece: the document's id, ``start`` (ids of the document before
    the piece), ``length``, ``ids_crc32``, ``doc_tokens`` (ids of the whole document, its
    end id included), ``sequence_id``, ``offset`` (ids of the sequence before the piece)
    and, if asked for, the ``ids``.  A null or empty text is its end id alone; repeated
    rows are packed as often as they occur.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(tokenizer), Packer(length)
        sequence = TaskContext.get().partitionId() << 32

        def rows(windows: Iterator[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            out: list[tuple] = []
            for window in windows:
                offset = 0
                for key, start, ids, total in window:
                    out.append((key, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, sequence, offset, ids.astype(np.int32) if with_ids else None))
                    offset += len(ids)
                sequence += 1
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 8, types, strict=True)], names)

        names = ["id", *(c.split()[0] for c in SCHEMA.split(", "))]
        types = [None, *[pa.int64()] * 6, pa.list_(pa.int32())]
        for batch in batches:
            types[0] = batch.column(0).type
            keys = batch.column(0).to_pylist()
            for rows_at, data, offsets in text_slices(pa.array(range(len(keys))), batch.column(1), ENCODED_BYTES):
                ids, bounds = with_end(*encode(data, offsets), end_id)
                yield rows(w for i, row in enumerate(rows_at) for w in packer.add(keys[row], ids[bounds[i] : bounds[i + 1]].copy()))
        if types[0] is not None:
            yield rows(packer.rest())

    packed = docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, {SCHEMA}").withColumnRenamed("id", id_col)
    return packed if with_ids else packed.drop("ids")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in sequences of 2048 ids, as one row per piece without the ids."""
    return pack(table(spark, folder, "documents"), default_tokenizer(), with_ids=False)
