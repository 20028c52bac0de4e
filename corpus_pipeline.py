"""Turn raw documents into packed training sequences, in five stages.

Each stage takes (spark, docs, folder of tables) and returns the documents that it keeps,
with the columns they came with; the last returns packed pieces.  What a stage returns is
written to the shared folder and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.decontamination import decontaminate
from reelframe.llm.languages import UNKNOWN, has_letter, identify, learn
from reelframe.llm.near_duplicates import without_near_duplicates
from reelframe.llm.packing import pack
from reelframe.llm.repeated_passages import remove_repeated_passages
from reelframe.llm.tables import numbered, stored, table, without
from reelframe.llm.tokens import default_tokenizer


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; those without a letter go.

    If no document has a label to learn from, all that have a letter stay.
    """
    model = learn(docs) if "lang" in docs.columns else None
    if not model or not model[0]:
        return docs.where(has_letter("text"))
    rows, key = numbered(docs)
    found = identify(rows, model, id_col=key)
    return without(rows, key, found.where(F.col("lang_pred") == UNKNOWN).select(key))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates, the one with the smallest id."""
    return without_near_duplicates(docs)


def unique_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that stand in more than one place; those of which nothing is left go."""
    others = [c for c in docs.columns if c != "text"]
    exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    row = docs.select(F.to_json(F.struct(*others), exact).alias("row"), "text")
    kept = remove_repeated_passages(row, id_col="row", spacing=True).where("n_removed < n_words")
    fields = F.from_json("row", docs.select(*others).schema, exact)
    text = kept.select(fields.alias("row"), F.col("kept").alias("text"))
    columns = {c: F.col("text") if c == "text" else F.col(f"row.{c}") for c in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return text.select(*(column.alias(name) for name, column in columns.items()))


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not repeat benchmark items."""
    return decontaminate(docs, table(spark, folder, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids in sequences of 2048."""
    return pack(docs, default_tokenizer())


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", unique_passages),
    ("benchmarks", clean_of_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
