"""Typed readers for the catalogue dumps and the box-office feed.

Catalogue dumps arrive as tab-separated text with a header, no quoting and
``\\N`` for NULL, plain or gzip-compressed, or already converted to Parquet.
Every reader takes a declared schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelframe.sources import schemas


def read_tsv(spark: SparkSession, path: str, schema: StructType, spread: int | None = None) -> DataFrame:
    """Typed bulk load of a dump: header, tab separator, quoting off, ``\\N`` is NULL.

    Quoting must stay off: a title that starts with an unclosed double quote
    would otherwise swallow the fields after it.  Gzip input is decompressed by
    file extension; since one task reads a whole gzip file, ``spread`` can
    redistribute its rows over that many partitions.
    """
    df = spark.read.csv(
        path,
        schema=schema,
        sep="\t",
        header=True,
        quote="",
        escape="",
        nullValue="\\N",
        mode="FAILFAST",
        enforceSchema=False,
    )
    if spread:
        df = df.repartition(spread)
    return df


def read_tsv_raw(spark: SparkSession, path: str) -> DataFrame:
    """A dump as plain text columns named by its header; ``\\N`` stays literal."""
    return spark.read.csv(path, sep="\t", header=True, quote="", escape="", inferSchema=False)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One JSON document per line; missing fields read as NULL."""
    return spark.read.schema(schema).json(path)


def read_json_arrays(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Files that each hold one JSON array of documents (one task per file)."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``folder`` as Parquet, else as ``.tsv`` or ``.tsv.gz``.

    The declared schema of the table (from ``schemas``) is applied to Parquet
    input as well, so a dump keeps the same column types in every format.
    """
    schema = schema or schemas.DUMPS.get(name)
    base = f"{folder.rstrip('/')}/{name}"
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(f"{base}.parquet")
    except AnalysisException:
        pass
    for suffix in (".tsv", ".tsv.gz"):
        try:
            return read_tsv(spark, base + suffix, schema)
        except AnalysisException:
            continue
    raise FileNotFoundError(f"no table {name} in {folder} (.parquet, .tsv or .tsv.gz)")


def read_dumps(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four catalogue dumps of a folder, keyed by table name."""
    return {name: read_table(spark, folder, name) for name in schemas.DUMPS}


def read_updates(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Later deliveries of the four dumps, keyed by dump: its columns with ``delivery_no`` and ``removed``."""
    marks = StructType().add("delivery_no", "long").add("removed", "boolean")
    return {name: read_table(spark, folder, f"{name}_updates", StructType([*marks, *schema])) for name, schema in schemas.DUMPS.items()}


def read_dump_texts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four dumps with every value as text; a missing value is ``\\N``, as in the dumps' own format."""
    texts = {}
    for name in schemas.DUMPS:
        base = f"{folder.rstrip('/')}/{name}"
        try:
            typed = spark.read.schema(schemas.DUMPS[name]).parquet(f"{base}.parquet")
            texts[name] = typed.select(*[F.coalesce(F.col(c).cast("string"), F.lit("\\N")).alias(c) for c in typed.columns])
        except AnalysisException:
            try:
                texts[name] = read_tsv_raw(spark, f"{base}.tsv").fillna("")
            except AnalysisException:
                texts[name] = read_tsv_raw(spark, f"{base}.tsv.gz").fillna("")
    return texts


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The box-office feed table: ``line_no`` plus seven ``struct<value>`` fields."""
    return read_table(spark, folder, "box_office_feed", schemas.BOX_OFFICE_FEED)


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """The feed from its JSON lines, one object per line, with ``line_no`` counted from 1.

    ``path`` is a file, or a folder whose files follow each other by name.  Lines are
    counted within each stretch that a task reads, and only the counts of the
    stretches are summed up, so no task sees the whole feed.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_at"),
    ).checkpoint(eager=True)
    stretches = lines.groupBy("_file", "_start").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = lines.join(stretches.withColumn("_before", before).drop("_n"), ["_file", "_start"])
    fields = F.from_json("value", schemas.BOX_OFFICE_FEED_LINE)
    return placed.select((F.col("_before") + F.col("_at") - F.col("_first") + 1).alias("line_no"), fields.alias("_f")).select("line_no", "_f.*")


def read_credit_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batches of new credits, in title_principals shape with a ``batch_no``."""
    return read_table(spark, folder, "credit_batches", schemas.CREDIT_BATCHES)
