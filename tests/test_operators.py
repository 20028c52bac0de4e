"""Generic operators on small hand-made frames."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from reelframe.functions.columns import parse_number, parse_prefixed_id, parse_string_array, row_to_json, split_list
from reelframe.operators.grouping import first_per_key, keep_singleton_groups, sample_k, top_k
from reelframe.operators.relational import (
    any_element,
    delete_where,
    join_any_key,
    link_if_exists,
    lookup,
    lookup_array,
    ne_or_missing,
    no_element_has,
    union_tagged,
    update_columns,
    update_from,
)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_id_and_number_parsing(spark):
    df = spark.createDataFrame([("tt0000012",), ("tt",), ("tt00a7",), (None,), ("nm5",), ("tt99999999999",)], "t string")
    got = [r[0] for r in df.select(parse_prefixed_id("t", "tt")).collect()]
    assert got == [12, None, None, None, None, 99999999999]
    nums = spark.createDataFrame([("1.23E6",), ("n/a",), ("",), ("-",), ("-2.5",), (".5",), ("7.",), ("12\n",)], "x string")
    assert [r[0] for r in nums.select(parse_number("x")).collect()] == [1230000.0, None, None, None, -2.5, 0.5, 7.0, None]


def test_only_json_arrays_of_strings_give_names(spark):
    good = {'["A","B, C"]': ["A", "B, C"], ' [ "A" , "say \\"hi\\"" ]\n': ["A", 'say "hi"'], "[]": [], '["]"]': ["]"]}
    # Made-up malformed texts.
    bad = ["['Self']", '[1,"A"]', '[{"a":1}]', "[true]", '["A"] junk', '["A"', '["A",]', '"A"', "", None]
    df = spark.createDataFrame([(t,) for t in [*good, *bad]], "t string")
    assert [r[0] for r in df.select(parse_string_array("t")).collect()] == [*good.values(), *[None] * len(bad)]


def test_split_list_keeps_null_and_order(spark):
    df = spark.createDataFrame([("b,a",), (None,), ("x",)], "g string")
    assert [r[0] for r in df.select(split_list("g")).collect()] == [["b", "a"], None, ["x"]]


def test_filters_and_updates(spark):
    df = spark.createDataFrame([(1, 2014), (2, None), (3, 2015)], "id int, y int")
    assert rows(df.where(ne_or_missing("y", 2014)), "id") == [(2,), (3,)]
    assert rows(delete_where(df, F.col("y") == 2014), "id") == [(2,), (3,)]
    up = update_columns(df, {"y": F.lit(0), "flag": F.lit(True)}, where=F.col("id") > 1)
    assert rows(up, "id", "y", "flag") == [(1, 2014, None), (2, 0, True), (3, 0, True)]


def test_lookups(spark):
    docs = spark.createDataFrame([(1, [10, 10, 11]), (2, None), (3, [99])], "id int, people array<int>")
    people = spark.createDataFrame([(10, "A"), (11, "B")], "pid int, name string")
    got = {r["id"]: sorted(p["name"] for p in r["found"]) for r in lookup_array(docs, "id", people, "people", "pid", "found").collect()}
    assert got == {1: ["A", "B"], 2: [], 3: []}
    flat = spark.createDataFrame([(1, 10), (2, 12)], "id int, pid int")
    got = {r["id"]: [p["name"] for p in r["m"]] for r in lookup(flat, people, "pid", "pid", "m").collect()}
    assert got == {1: ["A"], 2: []}


def test_update_from_and_link_if_exists(spark):
    target = spark.createDataFrame([(1, "a", 5), (2, "b", 6)], "k int, s string, n int")
    source = spark.createDataFrame([(2, None, 60)], "k int, s string, n int")
    assert rows(update_from(target, source, ["k"], ["s", "n"]), "k", "s", "n") == [(1, "a", 5), (2, None, 60)]
    parent = spark.createDataFrame([(1,), (1,)], "p int")
    assert rows(link_if_exists(target, "k", parent, "p", "link"), "k", "link") == [(1, 1), (2, None)]


def test_join_any_key_matches_once_per_row(spark):
    left = spark.createDataFrame([(1, "X", "X"), (2, "Y", "Z"), (3, None, "Q")], "id int, t string, o string")
    right = spark.createDataFrame([("X", 1), ("Z", 2), ("Y", 3)], "label string, v int")
    assert rows(join_any_key(left, ["t", "o"], right, "label"), "id", "v") == [(1, 1), (2, 2), (2, 3)]


def test_nested_filters(spark):
    df = spark.createDataFrame([(1, [(5, None)]), (2, [(6, "r")]), (3, None)], "id int, a array<struct<actor:int,role:string>>")
    assert rows(df.where(any_element("a", lambda s: s["actor"] == 6)), "id") == [(2,)]
    assert rows(df.where(no_element_has("a", "role")), "id") == [(1,), (3,)]


def test_windows_without_hot_groups(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), (None, 0), ("b", 2), ("b", 2)], "k string, o int")
    firsts = first_per_key(df, "k", "o")
    assert rows(firsts.where("_first"), "k", "o") == [("a", 1), ("b", 2), ("b", 2)]
    assert rows(keep_singleton_groups(df, ["k"]), "k") == [(None,)]


def test_sampling_and_top_k(spark):
    df = spark.range(100).withColumn("g", F.col("id") % 3)
    a = rows(sample_k(df, "id", 5, seed=3), "id")
    assert a == rows(sample_k(df.repartition(7), "id", 5, seed=3), "id") and len(a) == 5
    per_group = sample_k(df, "id", 4, seed=3, group="g")
    assert rows(per_group.groupBy("g").count(), "g", "count") == [(0, 4), (1, 4), (2, 4)]
    assert [r["id"] for r in top_k(df, [F.desc("id")], 3).collect()] == [99, 98, 97]
    assert sample_k(df, "id", 500, seed=1).count() == 100


def test_union_tagged_and_row_to_json(spark):
    a = spark.createDataFrame([(1,)], "id int")
    b = spark.createDataFrame([(2,)], "id int")
    u = union_tagged({"Comedy": a, "Non-Comedy": b}, "genre")
    assert rows(u.where("genre = 'Comedy'"), "id") == [(1,)]
    doc = spark.createDataFrame([(1, None, [(2, None)])], "a int, b string, c array<struct<x:int,y:string>>")
    assert json.loads(doc.select(row_to_json("a", "b", "c")).first()[0]) == {"a": 1, "c": [{"x": 2}]}


def test_small_helpers(spark, scratch):
    from reelframe.functions.columns import cast_lenient, euclidean_distance, fill_default, null_if_empty
    from reelframe.operators.grouping import collect_sorted, group_count, limit_rows
    from reelframe.operators.relational import promote_fields, unnest

    df = spark.createDataFrame([("\\N", None, [3.0, 4.0], {"v": "x"}), ("12", 5, [0.0, 0.0], None)], "s string, n int, p array<double>, w struct<v:string>")
    out = df.select(
        cast_lenient("s", "int").alias("i"),
        fill_default("n", 0).alias("n"),
        euclidean_distance(F.col("p"), F.array(F.lit(0.0), F.lit(0.0))).alias("d"),
        null_if_empty(F.filter("p", lambda x: x > 1)).alias("big"),
    ).collect()
    assert [tuple(r) for r in out] == [(None, 0, 5.0, [3.0, 4.0]), (12, 5, 0.0, None)]
    assert [r["wv"] for r in promote_fields(df, {"wv": "w.v"}).collect()] == ["x", None]
    assert unnest(df, "p", "x").count() == 4
    counts = {r["n"]: r["count"] for r in group_count(df, ["n"]).collect()}
    assert counts == {None: 1, 5: 1}
    assert df.select(collect_sorted("s")).first()[0] == ["12", "\\N"]
    assert limit_rows(df, 1).count() == 1


def test_raw_and_json_readers(spark, scratch):
    from reelframe.sources.readers import read_json_lines, read_tsv_raw
    from reelframe.sources.schemas import BOX_OFFICE_FEED_LINE

    with open(f"{scratch}/t.tsv", "w") as f:
        f.write('a\tb\n"x\t\\N\n')
    raw = read_tsv_raw(spark, f"{scratch}/t.tsv").first()
    assert (raw["a"], raw["b"]) == ('"x', "\\N")
    # A made-up feed line with one missing field and one unknown field.
    with open(f"{scratch}/f.json", "w") as f:
        f.write('{"title_ID": {"value": "tt0000001"}, "cost": {"value": "5"}, "extra": 1}\n')
    line = read_json_lines(spark, f"{scratch}/f.json", BOX_OFFICE_FEED_LINE).first()
    assert line["title_ID"]["value"] == "tt0000001" and line["titleLabel"] is None
