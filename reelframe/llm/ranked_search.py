"""The best documents for each of many text queries, ranked by integer term scores.

A document is a vector of impacts, one for each query term that it holds, and a query a
vector of weights; the score is their inner product.  A task sorts its vectors by length
and cuts them into buckets.  By the Cauchy-Schwarz inequality no vector of a bucket scores
above the bucket's greatest length times the query's, so most queries skip the buckets of
short vectors once they know enough good documents.  Within a bucket the query's heaviest
terms are looked up; together with the length of what remains they bound each score.
Documents that pass this bound are scored exactly, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.llm.spans import BYTE_VALUE, ragged, span_hashes, text_slices, word_bounds
from reelframe.llm.tables import stored, table

TOP = 20
BUCKET = 1024
# The heaviest terms that make up this share of a query's squared length are looked up for its bounds.
FOCUS = 0.97
# Queries are answered in blocks of about this many bytes of text; every task receives one block.
QUERY_BYTES = 1 << 20
# A task sorts so many impacts at a time.
SORTED_IMPACTS = 2_000_000
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
TERM = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(fingerprint of every term, terms before each text): runs of letters, digits and characters beyond ASCII, A-Z lower-cased."""
    starts, ends, first = word_bounds(TERM[data], offsets)
    return span_hashes(BYTE_VALUE[LOWER[data]], starts, ends), first


class Queries:
    """A block of queries: the terms they hold, and for each query which of them, how often."""

    def __init__(self, numbers: list[int], ids: list, texts: list[str | None]):
        self.numbers, self.ids = numbers, ids
        raw = [(t or "").encode() for t in texts]
        hashes, first = term_hashes(np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum([len(r) for r in raw])]))
        self.known, number = np.unique(hashes, return_inverse=True)
        self.terms = [np.unique(number[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:], strict=True)]


def query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[Queries]:
    """The queries in blocks of limited size; a text that is larger by itself makes a block alone."""
    held: list[Row] = []
    size = number = 0
    for row in queries.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).toLocalIterator():
        held.append(row)
        size += len(row["text"] or "")
        if size >= QUERY_BYTES:
            yield Queries(list(range(number, number + len(held))), [r["id"] for r in held], [r["text"] for r in held])
            number, held, size = number + len(held), [], 0
    if held:
        yield Queries(list(range(number, number + len(held))), [r["id"] for r in held], [r["text"] for r in held])


COUNTED = "ids binary, named binary, n_terms binary, held binary, terms binary, times binary, df array<long>, n_docs long, total long"


def counted_terms(docs: DataFrame, queries: Queries) -> DataFrame:
    """Packed rows with how often each document (id, text) holds each query term, and one row of sums for each task."""
    known = queries.known

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df, n_docs, total = np.zeros(len(known), np.int64), 0, 0
        for batch in batches:
            ids, named = batch.column(0).fill_null(0).to_numpy(), batch.column(0).is_valid().to_numpy(zero_copy_only=False)
            for rows, data, offsets in text_slices(pa.array(range(len(batch))), batch.column(1)):
                hashes, first = term_hashes(data, offsets)
                sizes = np.diff(first)
                n_docs, total = n_docs + int((sizes > 0).sum()), total + len(hashes)
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                mine = np.flatnonzero(known[at] == hashes)
                doc = np.repeat(np.arange(len(rows)), sizes)[mine]
                pairs, times = np.unique(doc * len(known) + at[mine], return_counts=True)
                doc, term = pairs // len(known), pairs % len(known)
                df += np.bincount(term, minlength=len(known))
                held = np.bincount(doc, minlength=len(rows))
                some = held > 0
                columns = (ids[rows][some], named[rows][some], sizes[some], held[some], term.astype(np.int32), times)
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (c.tobytes() for c in columns), strict=False))], schema)
        yield pa.RecordBatch.from_pylist([{"df": df, "n_docs": n_docs, "total": total}], schema)

    schema = pa.schema([*((c, pa.binary()) for c in ("ids", "named", "n_terms", "held", "terms", "times")), ("df", pa.list_(pa.int64())), ("n_docs", pa.int64()), ("total", pa.int64())])
    return docs.mapInArrow(run, COUNTED)


class Best:
    """The best documents found so far for each query."""

    def __init__(self, queries: int, top: int):
        self.top = top
        self.found = [(np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.int64))] * queries
        self.least = np.ones(queries, np.int64)  # a document must score as much to be among them

    def add(self, query: int, ids: np.ndarray, named: np.ndarray, scores: np.ndarray) -> None:
        """Take documents over that are better, or as good with a smaller id; those without an id come first."""
        ids, named, scores = (np.concatenate(c) for c in zip(self.found[query], (ids, named, scores), strict=True))
        order = np.lexsort((ids, named, -scores))[: self.top]
        self.found[query] = ids[order], named[order], scores[order]
        if len(order) == self.top:
            self.least[query] = scores[order[-1]]


def search_bucket(best: Best, queries: list[tuple[np.ndarray, np.ndarray, np.ndarray]], ids: np.ndarray, named: np.ndarray, norms: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, roots: np.ndarray) -> None:
    """Look for better documents among vectors of similar length.

    Each query gives its terms, heaviest first, their integer weights, and their floating
    coordinates; ``roots`` are the square roots of the terms' weights, which both sides
    of the inner product carry so that common terms add little to a vector's length.
    """
    order = np.argsort(term, kind="stable")
    doc, impact = doc[order], impact[order]
    coordinate = impact * roots[term[order]]
    first = np.searchsorted(term[order], np.arange(len(roots) + 1))
    for q, (terms, weights, coordinates) in enumerate(queries):
        if norms[0] * np.sqrt((coordinates**2).sum()) * (1 + 1e-9) < best.least[q]:
            continue
        squares = np.cumsum(coordinates**2)
        n = 1 + int(np.searchsorted(squares, FOCUS * squares[-1]))
        sizes = first[terms[:n] + 1] - first[terms[:n]]
        at = ragged(first[terms[:n]], sizes)
        partial = np.bincount(doc[at], coordinate[at] * np.repeat(coordinates[:n], sizes), len(ids))
        rest = np.maximum(norms**2 * (1 + 1e-9) - np.bincount(doc[at], coordinate[at] ** 2, len(ids)), 0)
        able = (partial + np.sqrt(rest * (coordinates[n:] ** 2).sum())) * (1 + 1e-9) >= best.least[q]
        if not able.any():
            continue
        sizes = first[terms + 1] - first[terms]
        at = ragged(first[terms], sizes)
        weight, mine = np.repeat(weights, sizes), able[doc[at]]
        scores = np.zeros(len(ids), np.int64)
        np.add.at(scores, doc[at][mine], weight[mine] * impact[at][mine])
        good = np.flatnonzero(scores >= best.least[q])
        if len(good):
            best.add(q, ids[good], named[good], scores[good])


def ranked_search(documents: DataFrame, queries: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``top`` documents of every query by score, ties by ascending document id.

    Terms are runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased.
    A term that ``df`` of N documents hold weighs floor(1000 ln((2N + 2) / (2df + 1))).  A
    document that has it tf times scores weight * (10**9 tf // (1000 tf + 12m)) for each
    time that the query names it, where m is 75 plus 25 times the document's length over
    the mean one, rounded down.  Documents with a score above 0 are listed.

    Document ids are integers; a row without one is ranked like the others.  Null and empty texts hold no
    terms, repeated rows are documents or queries of their own, and a query without a
    match has no rows.  Columns: the query's id, ``rank`` (from 1), the document's id, ``score``.
    """
    docs = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    kind = queries.schema[query_id_col].dataType
    found = documents.sparkSession.createDataFrame([], f"number long, query {kind.simpleString()}, doc long, score long")
    for block in query_blocks(queries, query_id_col, query_text_col):
        if len(block.known):
            found = found.unionAll(_best_of_tasks(docs, block, top, kind.simpleString()))
    place = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), F.col("doc").asc_nulls_first()))
    ranked = found.select("*", place.alias("rank")).where(F.col("rank") <= top)
    return ranked.select(F.col("query").alias(query_id_col), "rank", F.col("doc").alias(id_col), "score")


def _best_of_tasks(docs: DataFrame, block: Queries, top: int, kind: str) -> DataFrame:
    """The best documents of every task for each query of a block."""
    counted = stored(counted_terms(docs, block), "query-terms")
    sums = counted.where("df is not null")
    n_docs, total = sums.agg(F.sum("n_docs"), F.sum("total")).first()
    if not total:
        return docs.sparkSession.createDataFrame([], f"number long, query {kind}, doc long, score long")
    df = np.zeros(len(block.known), np.int64)
    for r in sums.select(F.posexplode("df")).groupBy("pos").agg(F.sum("col").alias("df")).collect():
        df[r["pos"]] = r["df"]
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in df], np.int64)
    roots = np.sqrt(weights)
    prepared = []
    for terms, times in block.terms:
        terms, times = terms[df[terms] > 0], times[df[terms] > 0]
        order = np.argsort(-times * roots[terms], kind="stable")
        terms, times = terms[order], times[order]
        prepared.append((terms, times * weights[terms], times * roots[terms]))

    def search(best: Best, rows: list[dict]) -> None:
        kinds = {"ids": np.int64, "named": bool, "n_terms": np.int64, "held": np.int64, "terms": np.int32, "times": np.int64}
        ids, named, n_terms, held, term, times = (np.frombuffer(b"".join(r[c] for r in rows), t) for c, t in kinds.items())
        doc = np.repeat(np.arange(len(ids)), held)
        m = 75 + 25 * n_terms * n_docs // total
        impact = 1_000_000_000 * times // (1000 * times + 12 * m[doc])
        norms = np.sqrt(np.bincount(doc, (impact * roots[term]) ** 2, len(ids)))
        order = np.argsort(-norms, kind="stable")
        first = np.cumsum(held) - held
        for a in range(0, len(order), BUCKET):
            chosen = order[a : a + BUCKET]
            at = ragged(first[chosen], held[chosen])
            search_bucket(best, prepared, ids[chosen], named[chosen], norms[chosen], np.repeat(np.arange(len(chosen)), held[chosen]), term[at], impact[at], roots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, rows = Best(len(prepared), top), []
        for batch in batches:
            for row in batch.to_pylist():
                rows.append(row)
                if sum(len(r["terms"]) for r in rows) >= 4 * SORTED_IMPACTS:
                    search(best, rows)
                    rows = []
        if rows:
            search(best, rows)
        for number, query, (ids, named, scores) in zip(block.numbers, block.ids, best.found, strict=True):
            if len(ids):
                out = [{"number": number, "query": query, "doc": int(i) if n else None, "score": int(s)} for i, n, s in zip(ids, named, scores, strict=True)]
                yield pa.RecordBatch.from_pylist(out, pa.schema([("number", pa.int64()), ("query", query_type), ("doc", pa.int64()), ("score", pa.int64())]))

    query_type = pa.array(block.ids).type if any(i is not None for i in block.ids) else pa.int64()
    return counted.where("df is null").drop("df", "n_docs", "total").mapInArrow(run, f"number long, query {kind}, doc long, score long")


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """For every benchmark item the twenty documents that match it best."""
    return ranked_search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
