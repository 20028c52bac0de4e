"""Writers: Parquet tables, JSON lines, JSON-array files and lookup layouts."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.operators.ordering import interleaved
from reelframe.session import remove_folder

ROW_GROUP_BYTES = 16 << 20


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> DataFrame:
    """Store a query as a Parquet table and return it read back.

    Reading back cuts the lineage: later steps start from the stored files
    instead of recomputing the query.  By default an existing table at
    ``path`` is an error rather than silently replaced.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The declared schema also reads back an empty result (nothing to infer from).
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored.select(*df.columns)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists", compression: str = "none") -> None:
    """One JSON document per line; NULL fields are left out at every depth."""
    df.write.mode(mode).option("ignoreNullFields", True).json(path, compression=compression)


def _json_array_batches(batches):
    """Turn a partition of one-column JSON rows into lines of one JSON array."""
    first = True
    for batch in batches:
        docs = batch.column(0).to_pylist()
        if not docs:
            continue
        lines = []
        for doc in docs:
            lines.append(("[" if first else ",") + doc)
            first = False
        yield pa.RecordBatch.from_arrays([pa.array(lines, pa.string())], names=["value"])
    yield pa.RecordBatch.from_arrays([pa.array(["[]" if first else "]"], pa.string())], names=["value"])


def write_json_arrays(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write each partition as one file holding a single JSON array.

    Rows stream through an Arrow batch iterator per partition, so no partition
    is ever held as one value; NULL fields are left out of each document.
    """
    docs = df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "true"}).alias("doc"))
    lines = docs.mapInArrow(_json_array_batches, "value string")
    lines.write.mode(mode).text(path)


def write_for_lookup(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    range_by: list[str] | None = None,
    sort_by: list[str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Lay a table out so that filters skip data.

    ``range_by`` range-partitions the rows so each file covers a narrow,
    disjoint key range (Parquet min/max statistics then prune whole files for
    prefix lookups); ``partition_by`` writes one folder per value so equality
    filters prune folders; ``sort_by`` orders rows inside each file so row
    groups are prunable as well.  The number of tasks follows the data: adaptive
    execution joins small partitions and splits a folder that holds much of the table.
    End ``range_by`` with a unique column if many rows share the others.
    """
    if range_by:
        df = df.repartitionByRange(*range_by)
    elif partition_by:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    if partition_by or sort_by:
        df = df.sortWithinPartitions(*(partition_by or []), *(sort_by or []))
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_clustered(df: DataFrame, path: str, near: list[str], find: list[str], rows_per_file: int = 2_000_000) -> None:
    """Lay a table out for lookups by any of several columns.

    Rows with near values in the ``near`` columns go to the same files and row groups, so
    the minimum and maximum that Parquet keeps of each let a range or an equality skip most
    of them.  Columns in ``find`` get Bloom filters, by which an equality skips row groups
    wherever the value would lie in their range.  The rows are first stored as they come,
    as they are read for their number, for their order and for the files themselves.
    """
    unordered = f"{path.rstrip('/')}-unordered-{uuid.uuid4().hex[:12]}"
    stored = save_table(df, unordered)
    files = max(1, -(-stored.count() // rows_per_file))
    key = F.col(near[0]) if len(near) == 1 else interleaved(stored, near)
    rows = stored.withColumn("_place", key).repartitionByRange(files, "_place", *near).sortWithinPartitions("_place", *near).drop("_place")
    writer = rows.write.mode("errorifexists").option("parquet.block.size", ROW_GROUP_BYTES)
    for column in find:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true").option(f"parquet.bloom.filter.expected.ndv#{column}", rows_per_file)
    writer.parquet(path)
    remove_folder(df.sparkSession, unordered)
