"""Ranked search against scores of all pairs in plain Python, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import pytest

from reelframe.llm import ranked_search as search

DOCS = "doc_id long, text string, score string, rank int, number int"
QUERIES = "item_id string, text string, doc_id int"


def terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_ranks(docs: list[tuple], queries: list[tuple], top: int) -> list[tuple]:
    held = [(d[0], Counter(terms(d[1])), len(terms(d[1]))) for d in docs]
    n_docs, total = sum(n > 0 for *_, n in held), sum(n for *_, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    out = []
    for item, text, *_ in queries:
        scores = []
        for doc, counts, n in held:
            score = 0
            for t in terms(text):
                if t in counts:
                    m = 75 + 25 * n * n_docs // total
                    score += floor(1000 * log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m))
            if score > 0:
                scores.append((-score, doc is not None, doc or 0))
        out += [(item or "", i + 1, doc if named else -1, -score) for i, (score, named, doc) in enumerate(sorted(scores)[:top])]
    return sorted(out)


def found(df) -> list[tuple]:
    return sorted((r["item_id"] or "", r["rank"], -1 if r["doc_id"] is None else r["doc_id"], r["score"]) for r in df.collect())


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rng = random.Random(11)
    words = [f"w{i}" for i in range(40)] + ["Émile", "ÉMILE", "x1", "北京", "the"]
    texts: list[str | None] = [None, "", " .,- ", "the", "THE the", "north " * 5000, *["copies of one text w1"] * 70]
    texts += [" ".join(rng.choice(words[: rng.randrange(1, 46)]) for _ in range(rng.randrange(1, 200))) for _ in range(150)]
    return [(i * 3, t, "s", 1, 2) for i, t in enumerate(texts)] + [(None, "w1 w2 w3", "s", 1, 2)]


@pytest.fixture(scope="module")
def queries() -> list[tuple]:
    texts = ["w1 w2 w3 w3", "Copies, of: one text!", "émile the w40", "unheard words", None, "", "north", "w1 " * 50 + "w7"]
    return [(f"q{i}", t, 1) for i, t in enumerate(texts)] + [(None, "w5-w6", 1)]


@pytest.mark.parametrize("small", [False, True])
def test_ranks_match_scores_of_all_pairs(spark, docs, queries, small, monkeypatch):
    if small:  # one query in a block
        monkeypatch.setattr(search, "QUERY_BYTES", 1)
    rows = spark.createDataFrame(docs, DOCS).repartition(3)
    assert found(search.ranked_search(rows, spark.createDataFrame(queries, QUERIES), top=7)) == plain_ranks(docs, queries, 7)


def test_bounds_lose_nothing_in_small_buckets(docs, queries):
    import numpy as np

    texts = [(i, t) for i, t, *_ in docs if terms(t)]
    known = sorted({t for _, text in texts for t in terms(text)})
    number = {t: i for i, t in enumerate(known)}
    vectors = [{number[t]: 1000 * c // (c + 3) for t, c in Counter(terms(text)).items()} for _, text in texts]
    weights = np.arange(1, len(known) + 1) * 7
    roots = np.sqrt(weights)
    norms = np.array([sum((x * roots[t]) ** 2 for t, x in v.items()) ** 0.5 for v in vectors])
    prepared = []
    for _, text, *_ in queries:
        counts = Counter(number[t] for t in terms(text) if t in number)
        order = sorted(counts, key=lambda t: -counts[t] * roots[t])
        c = np.array([counts[t] for t in order], np.int64)
        chosen = np.array(order, np.int64)
        prepared.append((chosen, c * weights[chosen], c * roots[chosen]))
    best = search.Best(len(prepared), 5)
    by_length = np.argsort(-norms, kind="stable")
    for a in range(0, len(by_length), 16):
        chosen = by_length[a : a + 16]
        entries = [(i, t, x) for i, d in enumerate(chosen) for t, x in vectors[d].items()]
        doc, term, impact = (np.array(c, np.int64) for c in zip(*entries, strict=True))
        search.search_bucket(best, prepared, chosen, np.ones(len(chosen), bool), norms[chosen], doc, term, impact, roots)
    for (ids, _, scores), (terms_of, w, _) in zip(best.found, prepared, strict=True):
        every = sorted((-sum(int(b) * v.get(int(t), 0) for t, b in zip(terms_of, w, strict=True)), i) for i, v in enumerate(vectors))
        assert [(-s, i) for s, i in every if s < 0][:5] == list(zip(scores.tolist(), ids.tolist(), strict=True))


def test_empty_tables(spark, docs, queries):
    rows, items = spark.createDataFrame(docs, DOCS), spark.createDataFrame(queries, QUERIES)
    assert search.ranked_search(rows.limit(0), items).isEmpty()
    assert search.ranked_search(rows, items.limit(0)).isEmpty()
