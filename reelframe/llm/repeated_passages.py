"""Remove passages of words that stand in more than one place of a corpus.

A passage is a run of 35 words.  Every such run holds 20 shorter phrases; the one with
the smallest fingerprint is the same wherever the run stands, so a repeated run has a
recurring phrase.  Exchanging these fingerprints tells which phrases recur, and where.
An Aho-Corasick automaton for each batch of texts locates all occurrences of the phrases
known to stand in it.  The runs around these occurrences are counted over the whole
corpus, and the words of those that occur again are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.exchange import Places, covered, keyed, packed_schema, parts_of, received_texts, repeated_windows, send_texts, sent_windows
from reelframe.llm.spans import BYTE_VALUE, ragged, rolling_min, span_hashes, text_slices, window_hashes, word_bounds
from reelframe.llm.tables import table

WIDTH = 35
PHRASE = 16
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
SENT = packed_schema("windows", "keys", "places")


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and fingerprints of all words, and the number of words before each text."""
    starts, ends, first = word_bounds(~SPACE[data], offsets)
    return starts, ends, span_hashes(BYTE_VALUE[data], starts, ends), first


def _text_of(first: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def _phrases(docs: DataFrame, width: int, phrase: int, parts: int) -> DataFrame:
    """The phrase with the smallest fingerprint of every run of ``width`` words."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for keys, data, offsets in text_slices(batch.column(0), batch.column(1)):
                _, _, words, first = _words(data, offsets)
                if len(words) < width:
                    continue
                text = _text_of(first)
                hashes = window_hashes(words, phrase)
                phrases = width - phrase + 1  # in a run
                least = rolling_min(hashes, phrases)
                least[text[: len(least)] != text[width - 1 :]] = 0
                # A phrase is chosen if it is the smallest of any run that holds it.
                around = np.pad(least, phrases - 1)
                places = np.flatnonzero(~rolling_min(~around, phrases) == hashes)
                yield hashes[places], keys[text[places]], places - first[text[places]]

    return docs.select("key", "text").mapInArrow(lambda batches: sent_windows(choose(batches), parts), SENT)


def occurrences(symbols: np.ndarray, places: np.ndarray, phrase: int) -> np.ndarray:
    """Start of every occurrence, in a sequence of word numbers, of the phrases that stand at ``places``.

    Each word is written as three characters, or more if the numbers need them, of which
    only the first is above 127, so that a match always begins at a word.
    """
    size = max(3, -(-int(symbols.max(initial=0)).bit_length() // 7))
    coded = np.stack([(symbols >> 7 * k & 127) + 128 * (k == size - 1) for k in reversed(range(size))], axis=1).astype(np.uint8).tobytes().decode("latin-1")
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for i in places:
        automaton.add_word(coded[size * i : size * (i + phrase)])
    if not len(automaton):
        return np.zeros(0, np.int64)
    automaton.make_automaton()
    ends = np.fromiter((end for end, _ in automaton.iter(coded)), np.int64)
    return (ends + 1) // size - phrase


def _located(texts: DataFrame, recurring: DataFrame, width: int, phrase: int, parts: int) -> DataFrame:
    """All runs of ``width`` words that hold a recurring phrase."""

    def locate(left: pa.Table, right: pa.Table) -> pa.Table:
        known = Places.of(right)

        def runs() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            for _, keys, data, offsets in received_texts(left):
                _, _, words, first = _words(data, offsets)
                places = known.among(keys, first[:-1])
                if not len(places):
                    continue
                _, symbols = np.unique(words, return_inverse=True)
                found = occurrences(symbols, places, phrase)
                text = _text_of(first)
                starts = np.flatnonzero(covered(np.maximum(found - (width - phrase), 0), width - phrase + 1, len(words) - width + 1))
                starts = starts[text[starts] == text[starts + width - 1]]
                yield window_hashes(words, width)[starts], keys[text[starts]], starts - first[text[starts]]

        return pa.Table.from_batches(sent_windows(runs(), parts), schema=pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in ("windows", "keys", "places"))]))

    return texts.groupBy("part").cogroup(recurring.groupBy("part")).applyInArrow(locate, SENT)


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, kept: np.ndarray) -> Iterator[bytes]:
    """The kept words of each text, joined by one space."""
    sizes = ends[kept] - starts[kept] + 1
    joined = np.append(data, np.uint8(0x20))[ragged(starts[kept], sizes)]
    at = np.concatenate([[0], np.cumsum(sizes)])
    joined[at[1:] - 1] = 0x20
    bounds = at[np.concatenate([[0], np.cumsum(kept)])[first]]
    return (joined[a : max(a, b - 1)].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True))


def _cut(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, first: np.ndarray, removed: np.ndarray) -> Iterator[bytes]:
    """Each text without the removed words and the white space after them."""
    stops = np.minimum(np.append(starts[1:], len(data))[: len(starts)], offsets[1:][_text_of(first)])
    keep = np.ones(len(data), bool)
    keep[ragged(starts[removed], (stops - starts)[removed])] = False
    return (data[a:b][keep[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True))


def remove_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH, phrase: int = PHRASE, spacing: bool = False) -> DataFrame:
    """Remove every word inside a run of ``width`` words that also starts anywhere else.

    Words are separated by ASCII white space and compared as they are.  Returns one row
    per document row: the id, ``n_words``, ``n_removed`` and ``kept`` (the other words,
    joined by one space, or with ``spacing`` in their own white space).  Runs never cross documents, may overlap, and are judged on the
    given texts, so all places of a repeated passage are removed; a repeated row repeats
    all its runs.  A null or empty text has no words.
    """
    docs = keyed(documents, id_col, text_col)
    parts = parts_of(docs)
    recurring = repeated_windows(_phrases(docs, width, phrase, parts), parts)
    repeated = repeated_windows(_located(send_texts(docs, parts), recurring, width, phrase, parts), parts)

    def remove(left: pa.Table, right: pa.Table) -> pa.Table:
        known = Places.of(right)
        out: list[tuple] = []
        for ids, keys, data, offsets in received_texts(left):
            starts, ends, _, first = _words(data, offsets)
            removed = covered(known.among(keys, first[:-1]), width, len(starts))
            gone = np.diff(np.concatenate([[0], np.cumsum(removed)])[first])
            kept = _cut(data, offsets, starts, first, removed) if spacing else _joined(data, starts, ends, first, ~removed)
            out += zip(ids, np.diff(first), gone, kept, strict=True)
        columns = zip(*out, strict=True) if out else [[]] * 4
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.binary())
        table = pa.Table.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], ["id", "n_words", "n_removed", "kept"])
        return table.set_column(3, "kept", table["kept"].cast(pa.string()))

    result = send_texts(docs, parts).groupBy("part").cogroup(repeated.groupBy("part")).applyInArrow(remove, "id string, n_words long, n_removed long, kept string")
    return result.select(F.col("id").cast(documents.schema[id_col].dataType).alias(id_col), "n_words", "n_removed", "kept")


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document are repeated passages, and a digest of the rest."""
    found = remove_repeated_passages(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
