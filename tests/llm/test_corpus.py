"""Corpus operators against plain Python versions, on rows made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reelframe.llm import decontamination, languages, near_duplicates, neighbours, packing, pages, records, repeated_passages, repeated_strings, warc
from reelframe.llm.tables import table
from reelframe.llm.tokens import default_tokenizer
from reelframe.session import run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key int, part int"
WORDS = [a + b for a in "bdfgklmn" for b in ("a", "e", "io", "u", "Ä", "é")]


def sample(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, near copies, a passage in many texts, self-repeating, tiny, empty and null texts; columns with names the library uses itself."""
    rng = random.Random(7)
    passage, base = sample(rng, 60), sample(rng, 200)
    texts: list[str | None] = [base, base, base + " end", "x " + base, None, "", "  \n ", "a", "a", "a b", "A b", "ab " * 300, "a b c d e f g " * 40, "<|endoftext|> a  b\n\n c"]
    for _ in range(12):
        texts.append(f"{sample(rng, 70)}\t{passage}\n{sample(rng, 30)}")
    for _ in range(8):
        words = base.split()
        words[rng.randrange(200)] = "changed"
        texts.append(" ".join(words))
    return [(i, t, "en" if i % 2 else None, "s", None if t is None else len(t), 1, 2) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {}
    for i, t, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: (len(s), root[i]) for i, s in sets.items()}


def removed(items: list, width: int, counts: Counter) -> list[bool]:
    out = [False] * len(items)
    for k in range(len(items) - width + 1):
        if counts[tuple(items[k : k + width])] > 1:
            out[k : k + width] = [True] * width
    return out


def windows(texts: list[list], width: int) -> Counter:
    return Counter(tuple(t[k : k + width]) for t in texts for k in range(len(t) - width + 1))


def test_repeated_passages_match_counted_windows(docs, rows):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t, *_ in rows]
    counts = windows(words, 35)
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in repeated_passages.remove_repeated_passages(docs).collect()}
    for i, w in enumerate(words):
        gone = removed(w, 35, counts)
        assert found[i] == (len(w), sum(gone), " ".join(x for x, g in zip(w, gone, strict=True) if not g))


def test_passages_of_a_text_with_millions_of_words(spark):
    passage = " ".join(f"p{i}" for i in range(40))
    rows = [(1, f"{passage} {' '.join(map(str, range((1 << 21) + 10)))} {passage}"), (2, "a b")]
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "n_words", "n_removed")
    assert sorted(map(tuple, found.collect())) == [(1, (1 << 21) + 90, 80), (2, 2, 0)]


def test_repeated_strings_match_counted_windows(docs, rows):
    texts = [list((t or "").encode()) for _, t, *_ in rows]
    counts = windows(texts, 200)
    found = {r["doc_id"]: (r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeated_strings.remove_repeated_strings(docs).collect()}
    for i, t in enumerate(texts):
        gone = removed(t, 200, counts)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        assert found[i] == (sum(gone), spans, bytes(x for x, g in zip(t, gone, strict=True) if not g))


@pytest.mark.parametrize("broadcast", [0, 1000])
def test_contamination(spark, monkeypatch, broadcast):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", broadcast)
    long = [f"w{i}" for i in range(20)]
    items = spark.createDataFrame([(1, " ".join(long)), (2, "Short, item"), (2, None), (3, "!!"), (None, "nameless")], "item_id long, text string")
    texts = [(1, "x " + "-".join(long[3:17]).upper() + " y"), (2, " ".join(long[:12])), (3, "a short item here"), (4, None), (5, ""), (6, "nameless")]
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in decontamination.contamination(spark.createDataFrame(texts, "doc_id long, text string"), items).collect()}
    assert found == {1: (16, 14, ["1"], True), 2: (12, 0, [], False), 3: (4, 2, ["2"], True), 4: (0, 0, [], False), 5: (0, 0, [], False), 6: (1, 1, [], True)}


def test_token_records_and_packing_hold_every_id(spark, docs, rows):
    encode = Tokenizer.from_file(default_tokenizer())
    ids = {i: encode.encode(t or "", add_special_tokens=False).ids for i, t, *_ in rows}
    files = records.write_records(docs, run_dir(spark, "records"), default_tokenizer())
    start = 0
    for r in records.read_records(files).orderBy("doc_id").collect():
        own = np.array([*ids[r["doc_id"]], 0], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)
    first = files.orderBy("part").first()
    assert [key for key, _ in records.read_at(first["path"], [1, 0], first["width"])] == [1, 0]

    pieces = packing.pack(docs, default_tokenizer(), length=64).orderBy("doc_id", "start").collect()
    whole: dict[int, list[int]] = {}
    fill: Counter = Counter()
    for p in pieces:
        whole.setdefault(p["doc_id"], []).extend(p["ids"])
        fill[p["sequence_id"]] += p["length"]
    assert whole == {i: [*own, 1] for i, own in ids.items()}
    assert max(fill.values()) == 64 and sum(n < 64 for n in fill.values()) <= docs.rdd.getNumPartitions()


def test_damaged_record_is_noticed(tmp_path):
    data = bytearray(records.frame(b"some data"))
    data[14] ^= 1
    (tmp_path / "f").write_bytes(data)
    import pyarrow as pa

    with pa.OSFile(str(tmp_path / "f")) as f, pytest.raises(ValueError, match="damaged"):
        records.read_frame(f)


def test_languages_of_held_out_documents(spark, small_dir):
    found = languages.predicted_languages(spark, small_dir).join(table(spark, small_dir, "documents").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.97 * len(found)


def test_every_language_of_a_mixture_is_found():
    n_langs, each = 6, 50
    words = np.full((5 * each + 20, n_langs), -30, np.float32)
    words[np.arange(5 * each), np.repeat(np.arange(5), each)] = -10
    words[5 * each :, 5] = -10
    share, chosen = languages.mixture(words, np.array([0, 5 * each, 5 * each + 20]))
    assert chosen.tolist() == [[True] * 5 + [False], [False] * 5 + [True]]
    assert np.allclose(share[0, :5], 0.2, atol=0.01)


def test_neighbours_recall(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 24))
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24), (5060, [None] * 24)]
    found: dict[int, list[int]] = {}
    for r in neighbours.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "id % 20 = 0", 20).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert sorted(found) == list(range(0, 3000, 20))
    hits = 0
    for q, ids in found.items():
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -scores))[:20]) & set(ids))
    assert hits >= 0.9 * 20 * len(found)


def test_archives_reject_records_inside_pages(spark):
    inner = warc.record("99", "http://x/", b"inner page", None).decode()
    html = ["<p>a</p>", inner * 20, None, "<p>a</p>", "", "é" * 5000]
    rows = spark.createDataFrame([(i, f"http://h/ {i}", h) for i, h in enumerate(html)], "page_id long, url string, html string").coalesce(1)
    archives = warc.write_archives(rows, run_dir(spark, "warc"))
    found = {int(r["page_id"]): (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in warc.read_archives(archives, stretch=700).collect()}
    refers = {3: "0", 4: "2"}
    assert found == {i: (len((h or "").encode()), "revisit" if i in refers else "response", refers.get(i)) for i, h in enumerate(html)}


def test_pages_are_restored_from_archives(spark):
    """The long addresses are made up; one ends like the start of a record."""
    urls = ["http://h/" + "a" * 9000, "http://h/" + "b" * 200_000 + "WARC/1.1", None, "http://h/c"]
    html = ["<p>ä</p>", "<p>b</p>", "<p>ä</p>", None]
    rows = spark.createDataFrame(list(zip(range(4), urls, html, strict=True)), "page_id long, url string, html string").coalesce(1)
    archives = warc.write_archives(rows, run_dir(spark, "warc"))
    for stretch in (5000, warc.STRETCH):
        found = {int(r["page_id"]): r for r in warc.read_archives(archives, stretch).withColumn("own", warc.payload_digest("payload")).collect()}
        assert [found[i]["url"] for i in range(4)] == urls
        assert [bytes(found[int(found[i]["refers_to"] or i)]["payload"]).decode() for i in range(4)] == [h or "" for h in html]
        assert all(r["own"] in (None, r["payload_digest"]) for r in found.values())


def test_files_are_read_in_tasks_by_size(spark):
    """The rows are made up: 60 different pages of 2 kB, which one task writes."""
    rows = spark.createDataFrame([(i, None, f"{i} " * 700) for i in range(60)], "id long, url string, text string").coalesce(1)
    archives = warc.write_archives(rows, run_dir(spark, "warc"), "id", "url", "text")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several record files
    try:
        files = records.write_records(rows, run_dir(spark, "records"), default_tokenizer(), id_col="id")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for found in (warc.read_archives(archives, stretch=9000, task_bytes=20_000), records.read_records(files, task_bytes=20_000)):
        tasks = found.select(F.spark_partition_id().alias("task")).groupBy("task").count().collect()
        assert sum(t["count"] for t in tasks) == 60 and len(tasks) > 1


def test_main_text_of_pages(spark):
    shared = "<div>Welcome to the common heading of every page on this small host</div>"
    html = ["<body class='has-sidebar'><nav>Menu</nav><article><h1>A &amp; B</h1><p>one\n two<br>three<p>four<div class='ad'>buy</div></article><footer>f</footer>", f"{shared}<div>Only here stands this text</div>", f"{shared}<p>Another one</p>", None]
    found = {r["page_id"]: r["text"] for r in pages.main_text(spark.createDataFrame([(i, "http://h/x", h) for i, h in enumerate(html)], "page_id long, url string, html string")).collect()}
    assert found == {0: "A & B\n\none two three\n\nfour", 1: "Only here stands this text", 2: "Another one", 3: ""}


def test_copies_and_other_hosts_cut_no_page(spark):
    heading, story, other = (" ".join(f"{name}{i}" for i in range(12)) for name in "hso")
    html = [("http://a/1", f"<p>{heading}<p>{story}"), ("http://a/1?print", f"<p>{heading}<p>{story}"), ("http://a/2", f"<p>{heading}<p>{other}"), ("http://b/1", f"<p>{heading}<p>{other}")]
    rows = spark.createDataFrame([(i, *page) for i, page in enumerate(html)], "page_id long, url string, html string").coalesce(1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")  # all texts meet in one task
    try:
        found = {r["page_id"]: r["text"] for r in pages.main_text(rows).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == {0: story, 1: story, 2: other, 3: f"{heading}\n\n{other}"}


@pytest.mark.parametrize(
    ("page", "parts"),
    [
        ("<div class='content has-sidebar'><article>A<div class='share'>s</div></article><div class='sidebar'>b</div></div>", ("A", "", "s\nb")),
        ("<article class='post category-social'>A</article><article>B</article>", ("A\n\nB", "", "")),
        ("<main><form id='page'><div class='has-ads'><article>A</article></div></form></main>", ("A", "", "")),
        ("<article>A<div class='related'><article>b</article></div></article><div id='comments'><article>c</article></div>", ("A", "", "b\nc")),
        ("<div>Main text</div><div class='sidebar'><article>Teaser</article></div>", (None, "Main text\nTeaser", "")),
        ("<div>Main text</div><aside><article>teaser</article></aside>", (None, "Main text", "teaser")),
    ],
)
def test_marks_around_articles(page, parts):
    assert pages._split(page) == parts


def test_empty_tables(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert repeated_strings.remove_repeated_strings(none).count() == 0
    assert decontamination.contamination(docs, items).where("contaminated").count() == 0
    assert packing.pack(none, default_tokenizer()).count() == 0
    assert records.read_records(records.write_records(none, run_dir(spark, "records"), default_tokenizer())).count() == 0
    assert {r["lang_pred"] for r in languages.identify(docs, languages.learn(none)).collect()} == {"und"}
    assert neighbours.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true", 3).count() == 0
    web = spark.createDataFrame([], "page_id long, url string, html string")
    assert pages.main_text(web).count() == 0
    assert warc.read_archives(warc.write_archives(web, run_dir(spark, "warc"))).count() == 0


def test_filters_decide_by_row(spark, small_dir):
    rng = random.Random(3)
    twice, others = sample(rng, 50), [sample(rng, 50) for _ in range(4)]
    item = table(spark, small_dir, "benchmark").where("length(text) > 100").first()["text"]
    rows = [(1, twice), (1, twice), (None, others[0]), (None, others[0]), (None, others[1]), (2, others[2]), (2, item), (None, item + " end"), (2, "12 34"), (None, others[3]), (None, None)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string").repartition(3)

    def kept(stage) -> list[tuple]:
        return sorted(((r["doc_id"], r["text"]) for r in stage(spark, docs, small_dir).collect()), key=str)

    assert kept(corpus_pipeline.known_language) == sorted((r for r in rows if r[1] not in (None, "12 34")), key=str)
    once = kept(corpus_pipeline.one_of_each_group)
    assert Counter(t for _, t in once if t and item not in t) == Counter([twice, *others, "12 34"])
    assert kept(corpus_pipeline.clean_of_benchmarks) == sorted((r for r in rows if not r[1] or item not in r[1]), key=str)


@pytest.mark.parametrize("from_files", [True, False])
def test_filters_keep_all_columns(spark, small_dir, scratch, from_files):
    rng = random.Random(9)
    rows = [(i, sample(rng, 50), "en", datetime(2020, 1, 1, 2, 3, 5, 123456 + i), f"own {i}", 0.1 * i) for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, seen timestamp, _row string, share double").repartition(3)
    if from_files:
        docs.write.parquet(f"{scratch}/docs")
        docs = spark.read.parquet(f"{scratch}/docs")
    want = sorted(docs.collect())
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns and sorted(kept.collect()) == want, name


def test_unlabelled_documents_stay(spark, small_dir):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 34", None), (3, None, None), (4, "слово", None)], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, small_dir).collect()} == {1, 4}
    assert {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs.drop("lang"), small_dir).collect()} == {1, 4}


def test_pipeline_stages_keep_columns(spark, small_dir):
    docs = table(spark, small_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.dtypes == docs.dtypes
    assert corpus_pipeline.run(spark, small_dir).count() > 0
