"""The loads read tab-separated dumps (plain and gzip) exactly like the Parquet tables."""

from __future__ import annotations

import gzip

import pyarrow.parquet as pq

from reelframe import jobs

DUMPS = ("title_basics", "title_ratings", "name_basics", "title_principals")


def _write_tsv(src: str, dst: str, name: str, compress: bool) -> None:
    table = pq.read_table(f"{src}/{name}.parquet")
    cols = table.column_names
    lines = ["\t".join(cols)]
    for row in table.to_pylist():
        lines.append("\t".join("\\N" if row[c] is None else str(row[c]) for c in cols))
    text = "\n".join(lines) + "\n"
    if compress:
        with gzip.open(f"{dst}/{name}.tsv.gz", "wt", encoding="utf-8") as f:
            f.write(text)
    else:
        with open(f"{dst}/{name}.tsv", "w", encoding="utf-8") as f:
            f.write(text)


def test_tsv_dumps_load_like_parquet(spark, small_dir, scratch):
    for i, name in enumerate(DUMPS):
        _write_tsv(small_dir, scratch, name, compress=i % 2 == 1)
    from_tsv = {r["table"]: r["rows"] for r in jobs.build_movie_schema(spark, scratch).collect()}
    from_parquet = {r["table"]: r["rows"] for r in jobs.build_movie_schema(spark, small_dir).collect()}
    assert from_tsv == from_parquet
    tsv_roles = sorted(map(tuple, jobs.catalogue_title_roles(spark, scratch).collect()))
    assert tsv_roles == sorted(map(tuple, jobs.catalogue_title_roles(spark, small_dir).collect()))
    tsv_titles = sorted(map(tuple, jobs.catalogue_titles(spark, scratch).collect()), key=repr)
    assert tsv_titles == sorted(map(tuple, jobs.catalogue_titles(spark, small_dir).collect()), key=repr)
