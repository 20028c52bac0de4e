"""Reading the corpus tables and storing intermediate ones."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.session import run_dir

def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def numbered(documents: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key for each row, as ids may be missing or shared, and the name of that new column.

    Rows that come straight from files are named by their file and place in it; the rows
    of any other table are stored with a number, so that a task that runs again gives the same.
    """
    key = "_row"
    while key in (c.lower() for c in documents.columns):
        key += "_"
    plan = documents._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.children().head()
    if plan.nodeName() == "LogicalRelation" and "_metadata" not in documents.columns:
        try:
            return documents.withColumn(key, F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))), key
        except AnalysisException:  # not a kind of file that has places
            pass
    return stored(documents.withColumn(key, F.monotonically_increasing_id()), "numbered-rows"), key


def without(documents: DataFrame, key: str, rows: DataFrame) -> DataFrame:
    """The ``numbered`` documents whose key is not among ``rows`` (one column), with the columns they came with.

    The keys are written first, so that Spark knows how many there are and moves the
    documents only if they are too many to send to every task.
    """
    dropped = stored(rows.toDF("_dropped"), "dropped-rows")
    return documents.join(dropped, documents[key] == dropped["_dropped"], "left_anti").drop(key)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once into the shared folder and read it back, so that later steps do not repeat its work."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
