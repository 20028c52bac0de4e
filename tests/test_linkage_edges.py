"""Feed cleaning and linkage on hand-made feed lines (all values made up for the test)."""

from __future__ import annotations

import pytest

from reelframe import jobs
from reelframe.plans import linkage
from reelframe.sources.readers import read_feed, read_json_arrays
from reelframe.sources.sinks import write_json_arrays
from tests.helpers import title, write_inputs

FEED = [
    # line, id, label, currency, box office, cost, distributor, rating
    (1, "tt0000001", "Alpha", "euro", "1.5E3", "100", "Dist A", "PG"),
    (2, "tt0000001", "Alpha again", "United States dollar", "n/a", None, None, None),
    (3, "tt0000002", "Beta", None, "500", "100", "Dist B", None),
    (4, "tt00a7", "Gamma Original", "Swiss franc", "10", "-", None, "R"),
    (5, "tt0000003", "Label only", None, None, None, None, None),
    (6, None, "Alpha", "person", "7", "", None, None),
    (7, "tt", "Common", "1", ".5", "2e-1", None, None),
    (8, "tt0000009", "Delta", "pound sterling", "12.", " 3", "Dist D", "G"),
]

BASICS = [
    title(1, name="Alpha"),
    title(2, name="Beta"),
    title(3, name="Unrelated", original="Gamma Original"),
    title(4, name="Common"),
    title(5, name="Common"),
    title(6, name='Say "Hi"'),
]


@pytest.fixture()
def feed_dir(spark, scratch):
    return write_inputs(spark, scratch, basics=BASICS, feed=FEED)


def test_clean_feed_ids_money_and_repeats(spark, feed_dir):
    rows = {r["line_no"]: r for r in jobs.clean_feed(spark, feed_dir).collect()}
    assert rows[1]["_id"] == 1 and rows[1]["box_office"] == pytest.approx(1665.0) and rows[1]["cost"] == pytest.approx(111.0)
    assert rows[2]["_id"] is None and rows[2]["box_office"] is None
    assert rows[3]["_id"] == 2 and rows[3]["box_office"] is None and rows[3]["cost"] is None
    assert rows[4]["_id"] is None and rows[4]["box_office"] is None
    assert rows[6]["_id"] is None and rows[6]["box_office"] == 7.0 and rows[6]["cost"] is None
    assert rows[7]["_id"] is None and rows[7]["box_office"] == 0.5 and rows[7]["cost"] == pytest.approx(0.2)
    assert rows[8]["box_office"] == pytest.approx(15.84) and rows[8]["cost"] is None
    assert len(rows) == len(FEED)


def test_convert_currency_unknown_or_missing_label_gives_null(spark, feed_dir):
    rows = {r["line_no"]: r for r in jobs.convert_currency(spark, feed_dir).collect()}
    assert rows[3]["currency"] is None and rows[3]["box_office_usd"] is None
    assert rows[4]["currency"] == "Swiss franc" and rows[4]["box_office_usd"] is None
    assert rows[1]["cost_usd"] == pytest.approx(111.0)


def test_label_only_line_counts_by_id_but_changes_nothing_by_title(spark, feed_dir):
    assert jobs.count_enriched(spark, feed_dir).first()["enriched"] == 3
    by_title = {r["_id"]: r for r in jobs.enrich_by_title(spark, feed_dir).collect()}
    assert by_title[3]["box_office"] is None and by_title[3]["distributorLabel"] is None
    assert by_title[1]["distributorLabel"] == "Dist A"  # first line per label wins
    assert by_title[4]["box_office"] == 0.5 and by_title[5]["box_office"] == 0.5


def test_original_title_matches_only_with_two_keys(spark, feed_dir):
    one = {r["_id"]: r for r in jobs.enrich_by_title(spark, feed_dir).collect()}
    two = {r["_id"]: r for r in jobs.enrich_by_title_two_keys(spark, feed_dir).collect()}
    assert one[3]["MPAA_film_ratingLabel"] is None
    assert two[3]["MPAA_film_ratingLabel"] == "R"
    for key, row in one.items():
        if any(v is not None for v in list(row)[1:]):
            assert tuple(two[key]) == tuple(row)


def test_several_matches_and_report(spark, feed_dir):
    several = [tuple(r) for r in jobs.feed_titles_with_several_matches(spark, feed_dir).collect()]
    assert several == [("Common", 2)]
    report = jobs.linkage_report(spark, feed_dir).first().asDict()
    assert report == {"changed_by_title": 4, "matched_by_id": 3, "difference": 1, "labels_with_several_matches": 1}


def test_json_array_files_round_trip(spark, feed_dir, scratch):
    cleaned = linkage.clean_feed(read_feed(spark, feed_dir))
    path = f"{scratch}/arrays"
    write_json_arrays(cleaned.repartition(3), path)
    text = "".join(open(p).read() for p in __import__("glob").glob(f"{path}/part-*"))
    assert text.count("[") >= 1
    back = read_json_arrays(spark, path, cleaned.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, cleaned.collect()), key=repr)
