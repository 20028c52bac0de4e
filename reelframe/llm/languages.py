"""Identify the languages of documents, including documents that mix several.

A language is described by how often its words hold each run of three bytes.  A document
is seen as a mixture: every word comes from one language, with proportions that
expectation-maximisation estimates for each document.  Then the set of languages is
chosen by penalised likelihood, so that a few stray words do not add a language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.llm.spans import text_slices, word_bounds
from reelframe.llm.tables import stored, table

UNKNOWN = "und"
BINS = 1 << 16
SAMPLE_PER_LANGUAGE = 4000
SHARES = 256
ROUNDS = 6
LETTER = np.array([chr(b).isalpha() or b >= 0x80 for b in range(256)])
LOWER = np.where(LETTER, np.frombuffer(bytes(range(256)).lower(), np.uint8), 0x20).astype(np.uint32)


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Bin of the three bytes around each byte; all but letters count as spaces."""
    low = np.pad(LOWER[data], 1, constant_values=0x20)
    return ((low[:-2] * 0x1F1F1F1F + low[1:-1] * 0x9E3779B1 + low[2:] * 0x85EBCA6B) >> np.uint32(16)).astype(np.int64)


def learn(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages, sorted, and the log-probabilities of their trigrams.

    Learns from at most ``sample`` documents of each language, the ones whose ids have the
    smallest fingerprints.  Rows without a text, id or language are left out.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    # Ranked in shares of a language first, so that no task sorts all the ids of a frequent one.
    share = F.pmod(F.xxhash64("id", F.lit("share")), F.lit(SHARES))
    ranked = rows.select("id", "lang")
    for keys in (["lang", share], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.xxhash64("id"), "id"))).where(F.col("rank") <= sample)
    chosen = stored(ranked.select("id", "lang").distinct(), "language-sample")

    def count(group: pa.Table) -> pa.Table:
        counts = np.zeros(BINS, np.int64)
        for batch in group.select(["id", "text"]).to_batches():
            for _, data, _ in text_slices(pa.array(range(len(batch))), batch.column(1)):
                counts += np.bincount(_trigrams(data)[LETTER[data]], minlength=BINS)
        return pa.table({"lang": [group["lang"][0].as_py()], "counts": pa.array([counts.tobytes()], pa.binary())})

    found = rows.join(chosen, ["id", "lang"], "left_semi").groupBy("lang").applyInArrow(count, "lang string, counts binary").collect()
    found.sort(key=lambda r: r["lang"])
    counts = np.array([np.frombuffer(r["counts"], np.int64) for r in found], np.float64).reshape(-1, BINS) + 0.5
    return [r["lang"] for r in found], np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32)


def mixture(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of languages in each text, and which of them it is taken to hold.

    ``words`` has the log-likelihood of each word in each language; text i has the words
    from ``first[i]`` up to ``first[i + 1]``, at least one.
    """
    n_words = np.diff(first)
    likely = np.exp(words - words.max(axis=1, keepdims=True)) + np.float32(1e-6)
    n_langs = words.shape[1]
    share = np.full((len(n_words), n_langs), 1 / n_langs, np.float32)
    for _ in range(ROUNDS):
        weight = np.repeat(share, n_words, axis=0) * likely
        weight /= weight.sum(axis=1, keepdims=True)
        share = np.add.reduceat(weight, first[:-1], axis=0) / n_words[:, None]
    order = np.argsort(-share, axis=1, kind="stable")
    best = np.full(len(n_words), -np.inf)
    size = np.zeros(len(n_words), np.int64)
    text = np.repeat(np.arange(len(n_words)), n_words)
    # The k languages with the largest shares, for every k: each adds its part to the sums of those before it.
    total, explained = np.zeros(len(n_words), np.float32), np.zeros(len(words), np.float32)
    for k in range(1, n_langs + 1):
        added = order[:, k - 1]
        part = share[np.arange(len(n_words)), added]
        total += part
        explained += part[text] * likely[np.arange(len(words)), added[text]]
        fit = np.add.reduceat(np.log(explained / total[text] + 1e-9), first[:-1]) - k * (np.log(n_words) / 2 + 2)
        size[fit > best] = k
        best = np.maximum(best, fit)
    chosen = np.zeros_like(share, bool)
    np.put_along_axis(chosen, order, np.arange(n_langs) < size[:, None], axis=1)
    share = np.where(chosen, share, 0)
    return share / share.sum(axis=1, keepdims=True), chosen


def has_letter(text_col: str) -> Column:
    """Whether a text has a letter of any script; null for a null text."""
    return F.col(text_col).rlike(r"\p{L}")


def identify(documents: DataFrame, model: tuple[list[str], np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The languages of each document row: id, ``lang_pred``, ``score`` and ``languages``.

    ``lang_pred`` has the largest proportion, ``score``; ``languages`` maps every language
    found to its proportion.  Ties go to the name that sorts first.  A text that is null or
    has no letter is ``und`` with score 0, as is every text if nothing was learned.
    """
    names, table_of = model
    docs = documents.select(F.col(id_col).alias("id"), F.when(has_letter(text_col), F.col(text_col)).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(pa.array(range(len(batch))), batch.column(1)):
                found: list[tuple] = [(UNKNOWN, 0.0, [])] * len(rows)
                starts, ends, first = word_bounds(LETTER[data], offsets)
                has = np.flatnonzero(np.diff(first))
                if names and len(has):
                    scores = table_of[np.append(_trigrams(data), 0)]  # one more, for a word that ends with the data
                    edges = np.stack([starts, ends], axis=1).ravel()
                    words = np.add.reduceat(scores, edges, axis=0)[::2]
                    share, _ = mixture(words, np.append(first[has], first[-1]))
                    for i, s in zip(has, share, strict=True):
                        found[i] = (names[int(s.argmax())], min(1.0, float(s.max())), [(names[j], float(s[j])) for j in np.flatnonzero(s)])
                columns = zip(*found, strict=True)
                kinds = (pa.string(), pa.float64(), pa.map_(pa.string(), pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *(pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True))], ["id", "lang_pred", "score", "languages"])

    schema = f"id {docs.schema['id'].dataType.simpleString()}, lang_pred string, score double, languages map<string,double>"
    return docs.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id") -> Column:
    """One document in five is kept out of learning, to measure accuracy on."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learned from those that are not held out."""
    documents = table(spark, folder, "documents")
    return identify(documents, learn(documents.where(~held_out()))).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
