"""Moving large numbers of small values between tasks as packed columns.

A packed row holds the values that one task sends to one part of the cluster, each
column as the bytes of an array.  Spark shuffles and groups the rows by ``part``; the
tasks work on whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.llm.spans import ragged, text_slices

TEXT_ROWS = "part int, ids array<string>, keys binary, sizes binary, texts binary"
SENT_BYTES = 8 << 20
SENT_VALUES = 2_000_000


def parts_of(df: DataFrame) -> int:
    """Into how many parts to deal values: one for each shuffle partition, as every sender makes a row for each."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def packed_schema(*columns: str) -> str:
    """Schema of packed rows with the given columns."""
    return ", ".join(["part int", *(f"{c} binary" for c in columns)])


def packed(part: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """One row for every part that occurs; the order of values within a part is kept."""
    order = np.argsort(part, kind="stable")
    sorted_part = part[order]
    first = np.flatnonzero(np.concatenate([[True], np.diff(sorted_part) != 0])) if len(part) else np.zeros(0, np.int64)
    last = np.append(first[1:], len(part))[: len(first)]
    arrays = [pa.array(sorted_part[first].astype(np.int32))]
    for values in columns.values():
        values = values[order]
        arrays.append(pa.array([values[a:b].tobytes() for a, b in zip(first, last, strict=True)], pa.binary()))
    return pa.Table.from_arrays(arrays, ["part", *columns])


def unpacked(rows: pa.Table, column: str, kind: type) -> np.ndarray:
    """The values of a packed column, of all rows."""
    return np.frombuffer(b"".join(rows[column].to_pylist()), kind)


def keyed(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id (as text), key and text of each document; rows with the same id and text have the same key."""
    return documents.select(F.col(id_col).cast("string").alias("id"), F.xxhash64(id_col, text_col).alias("key"), F.coalesce(text_col, F.lit("")).alias("text"))


def send_texts(docs: DataFrame, parts: int) -> DataFrame:
    """Texts dealt by key, compressed."""
    schema = pa.schema([("part", pa.int32()), ("ids", pa.list_(pa.string())), ("keys", pa.binary()), ("sizes", pa.binary()), ("texts", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys_of = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            for rows, data, offsets in text_slices(pa.array(range(len(ids))), batch.column(2), SENT_BYTES):
                keys, sizes = keys_of[rows], np.diff(offsets)
                part = keys % parts
                order = np.argsort(part, kind="stable")
                out = []
                for chosen in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                    text = b"".join(data[offsets[i] : offsets[i + 1]].tobytes() for i in chosen)
                    out.append({"part": int(part[chosen[0]]), "ids": [ids[rows[i]] for i in chosen], "keys": keys[chosen].tobytes(), "sizes": sizes[chosen].tobytes(), "texts": pa.compress(text, "zstd", asbytes=True)})
                yield pa.RecordBatch.from_pylist(out, schema)

    return docs.select("id", "key", "text").mapInArrow(run, TEXT_ROWS)


def received_texts(rows: pa.Table) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, keys, bytes, offsets) of the texts of a part, some at a time."""
    for row in rows.to_pylist():
        keys, sizes = np.frombuffer(row["keys"], np.int64), np.frombuffer(row["sizes"], np.int64)
        total = int(sizes.sum())
        data = pa.decompress(row["texts"], total, "zstd", asbytes=True) if total else b""
        yield row["ids"], keys, np.frombuffer(data, np.uint8), np.concatenate([[0], np.cumsum(sizes)])


class Places:
    """Numbers such as places within a text, by the key of the text."""

    def __init__(self, keys: np.ndarray, places: np.ndarray):
        order = np.argsort(keys, kind="stable")
        self.keys, self.places = keys[order], places[order].astype(np.int64)

    @classmethod
    def of(cls, rows: pa.Table) -> Places:
        """The places in packed rows."""
        return cls(unpacked(rows, "keys", np.int64), unpacked(rows, "places", np.uint32))

    def among(self, keys: np.ndarray, first: np.ndarray) -> np.ndarray:
        """All places of the given texts, counted from ``first[i]`` for text i."""
        a, b = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
        return self.places[ragged(a, b - a)] + np.repeat(first, b - a)


def covered(starts: np.ndarray, widths: int | np.ndarray, n: int) -> np.ndarray:
    """Which of n places lie in a run that begins at one of the starts and has that many places."""
    ends = np.minimum(starts + widths, n)
    return np.cumsum(np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1))[:n] > 0


def once_a_text(windows: np.ndarray, keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One place of every window in each text, copies of a text being one."""
    order = np.lexsort((keys, windows))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(windows[order]) != 0) | (np.diff(keys[order]) != 0)
    chosen = order[new]
    return windows[chosen], keys[chosen], places[chosen]


def repeated_windows(sent: DataFrame, parts: int, by_text: bool = False) -> DataFrame:
    """Of windows sent by fingerprint, those that occur more than once, sent back by key.

    Columns of the packed rows: ``windows`` (fingerprints), ``keys`` and ``places`` (where
    each starts).  A fingerprint that one task meets many times arrives from it as two
    occurrences at most; the others are in rows of negative parts, which pass through.
    With ``by_text`` only those count that occur in texts of different keys.
    """

    def decide(rows: pa.Table) -> pa.Table:
        windows, keys, places = unpacked(rows, "windows", np.uint64), unpacked(rows, "keys", np.int64), unpacked(rows, "places", np.uint32)
        if rows["part"][0].as_py() >= 0:
            if by_text:
                windows, keys, places = once_a_text(windows, keys, places)
            order = np.argsort(windows, kind="stable")
            same = np.diff(windows[order]) == 0
            again = np.zeros(len(order), bool)
            again[order[:-1][same]] = again[order[1:][same]] = True
            keys, places = keys[again], places[again]
        return packed(keys % parts, keys=keys, places=places)

    return sent.groupBy("part").applyInArrow(decide, packed_schema("keys", "places"))


def packed_windows(windows: np.ndarray, keys: np.ndarray, places: np.ndarray, parts: int) -> pa.Table:
    """Rows for ``repeated_windows``."""
    order = np.argsort(windows, kind="stable")
    sorted_windows = windows[order]
    third = np.zeros(len(order), bool)
    third[2:] = sorted_windows[2:] == sorted_windows[:-2]
    surplus = np.zeros(len(order), bool)
    surplus[order[third]] = True
    part = np.where(surplus, -1 - (keys % parts), (windows % np.uint64(parts)).astype(np.int64))
    return packed(part, windows=windows, keys=keys, places=places.astype(np.uint32))


def together(found: Iterator[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """Join the columns of small results, many values at a time."""
    held: list[tuple[np.ndarray, ...]] = []
    for columns in found:
        held.append(columns)
        if sum(len(h[0]) for h in held) >= SENT_VALUES:
            yield tuple(np.concatenate(c) for c in zip(*held, strict=True))
            held.clear()
    if held:
        yield tuple(np.concatenate(c) for c in zip(*held, strict=True))


def sent_windows(found: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], parts: int, by_text: bool = False) -> Iterator[pa.RecordBatch]:
    """Pack (fingerprints, keys, places) for ``repeated_windows``."""
    for columns in together(found):
        yield from packed_windows(*(once_a_text(*columns) if by_text else columns), parts).to_batches()
