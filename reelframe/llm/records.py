"""Token ids of documents as length-delimited binary records with an offset index.

A record file holds, for each document: the length of its data (8 bytes), a masked
checksum of those bytes (4), the data, and a masked checksum of the data (4), all
little-endian.  The data are a flag (1 if the document has an id), the document id
(8 bytes, signed) and the token ids, two bytes each if the vocabulary allows it, else
four.  The index file beside it holds the offset of every record (8 bytes each), for
reading records in any order.  Checksums are CRC-32, rotated by 15 bits and shifted by
a constant, so that data which hold checksums themselves are told apart.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.llm.files import TASK_BYTES, filesystem, new_file, spread
from reelframe.llm.spans import text_slices
from reelframe.llm.tables import stored, table
from reelframe.llm.tokens import ENCODED_BYTES, default_tokenizer, encoder, with_end
from reelframe.session import run_dir

END_ID = 0
HEADER = "<QI"
KEY = "<Bq"


def masked(data: bytes) -> int:
    """Masked checksum of some bytes."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    """One record."""
    size = struct.pack("<Q", len(data))
    return b"".join((size, struct.pack("<I", masked(size)), data, struct.pack("<I", masked(data))))


def read_frame(file: pa.NativeFile) -> bytes | None:
    """The data of the next record, or None at the end of the file; a damaged record raises ValueError."""
    head = file.read(struct.calcsize(HEADER))
    if not head:
        return None
    if len(head) < struct.calcsize(HEADER) or masked(head[:8]) != struct.unpack(HEADER, head)[1]:
        raise ValueError("damaged record length")
    size = struct.unpack(HEADER, head)[0]
    data = file.read(size + 4)
    if len(data) < size + 4 or masked(data[:size]) != struct.unpack("<I", data[size:])[0]:
        raise ValueError("damaged record")
    return data[:size]


def parse(data: bytes, width: int) -> tuple[int | None, np.ndarray]:
    """Document id and token ids of a record."""
    has_key, key = struct.unpack_from(KEY, data)
    return key if has_key else None, np.frombuffer(data, f"<u{width}", offset=struct.calcsize(KEY))


def read_at(path: str, positions: Sequence[int], width: int = 2) -> Iterator[tuple[int | None, np.ndarray]]:
    """The records at the given positions of a file, in that order, found through its index."""
    system, name = filesystem(path)
    with system.open_input_file(name + ".index") as f:
        offsets = np.frombuffer(f.read(), "<u8")
    with system.open_input_file(name) as f:
        for i in positions:
            f.seek(int(offsets[i]))
            yield parse(read_frame(f) or b"", width)


def write_records(documents: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode documents and write them in ascending id order; returns one row per file.

    The rows give ``path``, ``part`` (the order of the files), ``width`` (bytes of a token
    id), ``n_docs`` and ``n_tokens``.  Ids must be integers; null ids come first.  Rows
    that share an id follow each other in the order of their texts' fingerprints.  A null
    or empty text is its end id alone.  Only files named in the result count: a task that
    was lost may leave others behind.
    """
    order = [F.col("id"), F.xxhash64("text")]
    docs = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).repartitionByRange(*order).sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        width = 2 if len(encode.id_bytes) <= 1 << 16 else 4
        path, n_tokens, offsets, at = "", 0, [], 0
        for batch in batches:
            if not path and len(batch):
                path = new_file(folder, ".records")
                system, name = filesystem(path)
                out = system.open_output_stream(name)
            keys = batch.column(0).to_pylist()
            for rows, data, bounds in text_slices(pa.array(range(len(keys))), batch.column(1), ENCODED_BYTES):
                ids, bounds = with_end(*encode(data, bounds), end_id)
                narrow = ids.astype(f"<u{width}")
                for i, row in enumerate(rows):
                    key = keys[row]
                    record = frame(struct.pack(KEY, key is not None, key or 0) + narrow[bounds[i] : bounds[i + 1]].tobytes())
                    out.write(record)
                    offsets.append(at)
                    at += len(record)
                n_tokens += len(ids)
        if path:
            out.close()
            with system.open_output_stream(name + ".index") as index:
                index.write(np.array(offsets, "<u8").tobytes())
            yield pa.RecordBatch.from_pylist([{"path": path, "part": TaskContext.get().partitionId(), "width": width, "n_docs": len(offsets), "n_tokens": n_tokens}])

    return stored(docs.mapInArrow(run, "path string, part long, width long, n_docs long, n_tokens long"), "record-files")


def read_records(files: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Read record files back: document id, ``start`` (token ids of all documents before it) and ``ids_crc32``, ``n_tokens``."""
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # one small row per file
    todo = spread(files.select("path", "width", F.coalesce(before, F.lit(0)).alias("start")), files, F.col("n_tokens") * F.col("width"), task_bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, name = filesystem(row["path"])
                start, out = row["start"], []
                with system.open_input_stream(name, buffer_size=1 << 20) as f:
                    while (data := read_frame(f)) is not None:
                        key, ids = parse(data, row["width"])
                        out.append((key, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return todo.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document as a token record and list what the files hold."""
    return read_records(write_records(table(spark, folder, "documents"), run_dir(spark, "token-records"), default_tokenizer()))
