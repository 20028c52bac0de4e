"""Remove byte strings that stand in more than one place of a corpus, by prefix-free parsing.

The texts are parsed at triggers: the 200 bytes from any place on have one 64-byte string
with the smallest rolling hash, their trigger, which depends on these bytes alone.
Neighbouring places with the same trigger form a phrase, together with the bytes that its
last place needs, so phrases overlap and equal 200-byte strings lie in phrases of equal
trigger.  The dictionary holds each distinct phrase once; the parse says where each
stands.  All suffixes that begin in a phrase of several places are repeated as far as
200 bytes, which the parse alone tells.  Only among dictionary phrases that share a
trigger but differ are the suffixes themselves put in order, by the fingerprints of their
first 200 bytes, to find equal neighbours; so are those of a phrase that holds its
trigger more than once, as it can repeat itself.  Highly repetitive text costs little, because
its phrases are few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.exchange import Places, covered, keyed, packed, packed_schema, parts_of, received_texts, repeated_windows, send_texts, sent_windows, together, unpacked
from reelframe.llm.spans import BYTE_VALUE, ragged, rolling_min, span_hashes, text_slices, window_hashes
from reelframe.llm.tables import stored, table

WIDTH = 200
TRIGGER = 64
PARSE = packed_schema("triggers", "phrases", "keys", "places", "counts", "loops")
FOUND = packed_schema("keys", "places", "counts", "open")


def _parse(docs: DataFrame, width: int, trigger: int, parts: int) -> DataFrame:
    """Phrases of all texts: trigger, fingerprint of the phrase, key, first place, number of places, and whether it may repeat itself."""

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for keys, data, offsets in text_slices(batch.column(0), batch.column(1)):
                if len(data) < width:
                    continue
                values = BYTE_VALUE[data]
                hashes, held = window_hashes(values, trigger), width - trigger + 1
                least = rolling_min(hashes, held)
                inside = np.zeros(len(least) + 1, np.int64)  # places whose bytes lie in one text
                has = np.flatnonzero(np.diff(offsets) >= width)
                inside[offsets[has]] += 1
                inside[offsets[has + 1] - width + 1] -= 1
                inside = np.cumsum(inside[:-1]) > 0
                new = inside.copy()
                new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
                new[offsets[has]] = True
                starts = np.flatnonzero(new)
                text = np.searchsorted(offsets, starts, "right") - 1
                counts = np.minimum(np.append(starts[1:], len(data)), offsets[text + 1] - width + 1) - starts
                chosen = np.flatnonzero(~rolling_min(~np.pad(np.where(inside, least, np.uint64(0)), held - 1), held) == hashes)
                again = chosen[1:][(hashes[chosen[1:]] == hashes[chosen[:-1]]) & (np.diff(chosen) <= held)]
                loops = np.searchsorted(again, starts + counts + held - 1) > np.searchsorted(again, starts)
                yield least[starts], span_hashes(values, starts, starts + counts - 1 + width), keys[text], starts - offsets[text], counts, loops

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for triggers, names, keys, places, counts, loops in together(phrases(batches)):
            # A phrase that one task meets many times is sent twice; its other places are known to be repeated.
            order = np.argsort(names, kind="stable")
            surplus = np.zeros(len(order), bool)
            surplus[order[2:][names[order[2:]] == names[order[:-2]]]] = True
            part = np.where(surplus, -1 - (keys % parts), (triggers % np.uint64(parts)).astype(np.int64))
            yield from packed(part, triggers=triggers, phrases=names, keys=keys, places=places.astype(np.uint32), counts=counts.astype(np.uint32), loops=loops).to_batches()

    return docs.select("key", "text").mapInArrow(run, PARSE)


def _compare(parse: DataFrame, parts: int) -> DataFrame:
    """Places that the parse shows to be repeated (open = 0), and those whose suffixes must be compared (open = 1)."""

    def compare(rows: pa.Table) -> pa.Table:
        triggers, names = unpacked(rows, "triggers", np.uint64), unpacked(rows, "phrases", np.uint64)
        keys, places, counts = unpacked(rows, "keys", np.int64), unpacked(rows, "places", np.uint32), unpacked(rows, "counts", np.uint32)
        if rows["part"][0].as_py() < 0:
            return packed(keys % parts, keys=keys, places=places, counts=counts, open=np.zeros(len(keys), np.uint8))
        order = np.lexsort((names, triggers))
        triggers, names = triggers[order], names[order]
        new_trigger = np.concatenate([[True], triggers[1:] != triggers[:-1]])
        new_phrase = new_trigger | np.concatenate([[True], names[1:] != names[:-1]])
        first = np.flatnonzero(new_phrase)
        loops = unpacked(rows, "loops", np.bool_)[order]
        several = np.repeat(np.diff(np.append(first, len(order))) > 1, np.diff(np.append(first, len(order))))
        group = np.cumsum(new_trigger) - 1
        differ = np.bincount(group[first])[group] > 1
        repeated, opened = order[several], order[new_phrase & (differ | loops)]
        chosen = np.concatenate([repeated, opened])
        state = np.repeat(np.array([0, 1], np.uint8), [len(repeated), len(opened)])
        return packed(keys[chosen] % parts, keys=keys[chosen], places=places[chosen], counts=counts[chosen], open=state)

    return parse.groupBy("part").applyInArrow(compare, FOUND)


def _runs(rows: pa.Table, state: int) -> tuple[Places, Places]:
    """First places and numbers of places, of the rows in a state."""
    chosen = unpacked(rows, "open", np.uint8) == state
    keys = unpacked(rows, "keys", np.int64)[chosen]
    return tuple(Places(keys, unpacked(rows, c, np.uint32)[chosen]) for c in ("places", "counts"))


def _suffixes(texts: DataFrame, found: DataFrame, width: int, parts: int) -> DataFrame:
    """The first ``width`` bytes of every suffix that must be compared."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        places, counts = _runs(right, 1)

        def suffixes() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            for _, keys, data, offsets in received_texts(left):
                starts = places.among(keys, offsets[:-1])
                if len(starts):
                    at = ragged(starts, counts.among(keys, np.zeros(len(keys), np.int64)))
                    text = np.searchsorted(offsets, at, "right") - 1
                    yield window_hashes(BYTE_VALUE[data], width)[at], keys[text], at - offsets[text]

        return pa.Table.from_batches(sent_windows(suffixes(), parts), schema=pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in ("windows", "keys", "places"))]))

    return texts.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(run, packed_schema("windows", "keys", "places"))


def remove_repeated_strings(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH, trigger: int = TRIGGER) -> DataFrame:
    """Remove every byte inside a string of ``width`` bytes that also starts anywhere else.

    Texts are taken as UTF-8.  Returns one row per document row: the id, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept`` (the other bytes, which
    can begin or end within a character).  Strings never cross documents, may overlap, and
    are judged on the given texts; a repeated row repeats all its strings.  A null text is
    an empty one.
    """
    docs = keyed(documents, id_col, text_col)
    parts = parts_of(docs)
    found = stored(_compare(_parse(docs, width, trigger, parts), parts), "phrases")
    opened = repeated_windows(_suffixes(send_texts(docs, parts), found, width, parts), parts)
    repeated = found.select("part", "keys", "places", "counts", "open").unionByName(opened, allowMissingColumns=True)

    def remove(left: pa.Table, right: pa.Table) -> pa.Table:
        whole = pc.is_valid(right["open"])
        places, counts = _runs(right.filter(whole), 0)
        single = Places.of(right.filter(pc.invert(whole)))
        out: list[tuple] = []
        for ids, keys, data, offsets in received_texts(left):
            starts = np.concatenate([places.among(keys, offsets[:-1]), single.among(keys, offsets[:-1])])
            sizes = np.ones(len(starts), np.int64)
            known = counts.among(keys, np.zeros(len(keys), np.int64))
            sizes[: len(known)] = known
            removed = covered(starts, sizes - 1 + width, len(data))
            begins = removed.copy()
            begins[1:] &= ~removed[:-1]
            begins[offsets[:-1][np.diff(offsets) > 0]] |= removed[offsets[:-1][np.diff(offsets) > 0]]
            gone, spans = (np.diff(np.concatenate([[0], np.cumsum(c)])[offsets]) for c in (removed, begins))
            for i, n in enumerate(np.diff(offsets)):
                a, b = offsets[i], offsets[i + 1]
                out.append((ids[i], n, gone[i], spans[i], data[a:b][~removed[a:b]].tobytes()))
        columns = zip(*out, strict=True) if out else [[]] * 5
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.Table.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    result = send_texts(docs, parts).groupBy("part").cogroup(repeated.groupBy("part")).applyInArrow(remove, "id string, n_bytes long, n_removed long, n_spans long, kept binary")
    return result.select(F.col("id").cast(documents.schema[id_col].dataType).alias(id_col), "n_bytes", "n_removed", "n_spans", "kept")


def repeated_string_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of every document are repeated strings, and a digest of the rest."""
    found = remove_repeated_strings(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
