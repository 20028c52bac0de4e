"""All-or-nothing appends of credit batches to the credit table.

A batch is accepted when every row has a title, an ordering and a person, no
``(tconst, ordering)`` repeats inside it or hits the table (including rows of
earlier accepted batches), and every title and person exists.  Batches apply
in ascending ``batch_no``.

Every check that does not depend on earlier decisions runs for all batches at
once as distributed aggregates and anti-joins.  What remains sequential is
the rare key shared by two batches; those are settled in distributed rounds
that each decide at least the earliest undecided batch.

Batches can arrive in any number of deliveries.  A delivery first stores the
rows that it accepts in a folder of its own, then adds its decisions to the log
as one file.  Rows count as part of the table only through the log, so a
delivery that stops midway changes nothing, and a rerun decides its batches
again.  The base table is referenced, never copied.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from reelframe.sources.schemas import CREDIT_BATCHES, TITLE_PRINCIPALS

KEY = ["tconst", "ordering"]
LOG = "batch_no bigint, rows bigint, accepted boolean, delivery string"
CREDIT_COLUMNS = [f.name for f in TITLE_PRINCIPALS.fields]


def batch_checks(target: DataFrame, batches: DataFrame, basics: DataFrame, names: DataFrame) -> DataFrame:
    """Per batch: ``batch_no, rows, clean`` from the checks that need no earlier decision."""
    summary = batches.groupBy("batch_no").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.max((F.col("tconst").isNull() | F.col("ordering").isNull() | F.col("nconst").isNull()).cast("int")).alias("_nulls"),
    )
    repeated = batches.groupBy("batch_no", *KEY).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("batch_no")
    taken = batches.join(target.select(*KEY), KEY, "left_semi").select("batch_no")
    no_title = batches.where(F.col("tconst").isNotNull()).join(basics.select("tconst"), "tconst", "left_anti").select("batch_no")
    no_person = batches.where(F.col("nconst").isNotNull()).join(names.select("nconst"), "nconst", "left_anti").select("batch_no")
    bad = repeated.unionByName(taken).unionByName(no_title).unionByName(no_person).distinct().withColumn("_bad", F.lit(True))
    checked = summary.join(bad, "batch_no", "left")
    return checked.select(
        "batch_no", "rows", (~F.coalesce(F.col("_bad"), F.lit(False)) & (F.col("_nulls") == 0)).alias("clean")
    )


def _late_rejections(shared: DataFrame) -> DataFrame:
    """Batches that lose a shared key to an earlier accepted batch, found in rounds.

    ``shared`` holds ``(batch_no, tconst, ordering)`` for keys held by more than
    one clean batch.  Each round accepts every live batch that is the earliest
    live holder of all its shared keys (any earlier holder is already
    rejected), then rejects every holder of a key an accepted batch holds
    with a later number.  The earliest undecided batch is always decided, so
    the rounds end; each is a pair of distributed aggregates and joins, and
    only a count reaches the driver.
    """
    spark = shared.sparkSession
    none = spark.createDataFrame([], "batch_no bigint")
    accepted, rejected = none, none
    batches = shared.select("batch_no").distinct().checkpoint(eager=True)
    while True:
        live = shared.join(rejected, "batch_no", "left_anti")
        first = live.groupBy(*KEY).agg(F.min("batch_no").alias("_first"))
        earliest = live.join(first, KEY).groupBy("batch_no").agg(F.min((F.col("_first") == F.col("batch_no")).cast("int")).alias("_ok"))
        accepted = accepted.unionByName(earliest.where("_ok = 1").select("batch_no")).distinct().checkpoint(eager=True)
        taken = shared.join(accepted, "batch_no", "left_semi").select(*KEY, F.col("batch_no").alias("_owner"))
        losers = shared.join(taken, KEY).where(F.col("batch_no") > F.col("_owner")).select("batch_no")
        rejected = rejected.unionByName(losers).distinct().checkpoint(eager=True)
        if batches.join(accepted, "batch_no", "left_anti").join(rejected, "batch_no", "left_anti").isEmpty():
            return rejected


def decide(target: DataFrame, batches: DataFrame, basics: DataFrame, names: DataFrame) -> DataFrame:
    """``batch_no, rows, accepted`` for every batch, applying batches in order."""
    checks = batch_checks(target, batches, basics, names)
    clean = batches.join(checks.where("clean").select("batch_no"), "batch_no", "left_semi")
    # Keys held by more than one clean batch: only these make a decision depend on earlier ones.
    shared = clean.select("batch_no", *KEY).distinct()
    multi = shared.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    shared = shared.join(multi, KEY, "left_semi")
    verdicts = checks.select("batch_no", "rows", "clean")
    if shared.isEmpty():
        return verdicts.select("batch_no", "rows", F.col("clean").alias("accepted"))
    late = _late_rejections(shared).withColumn("_late", F.lit(True))
    out = verdicts.join(late, "batch_no", "left")
    return out.select("batch_no", "rows", (F.col("clean") & F.col("_late").isNull()).alias("accepted"))


def _decision_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The decisions of all deliveries so far."""
    try:
        return spark.read.schema(LOG).parquet(f"{out_dir}/decisions")
    except AnalysisException:  # nothing was delivered yet
        return spark.createDataFrame([], LOG)


def append_credit_batches(
    base: DataFrame, batches: DataFrame, basics: DataFrame, names: DataFrame, out_dir: str
) -> DataFrame:
    """Apply a delivery of batches to the credit table kept as ``base`` and ``out_dir``.

    Batches whose number was decided before are skipped; the others are checked
    against the table with all rows appended so far.  Returns ``batch_no, rows,
    accepted`` of every batch decided in this folder.
    """
    spark = batches.sparkSession
    log = _decision_log(spark, out_dir)
    new = batches.join(log.select(F.col("batch_no").alias("_known")), F.col("batch_no").eqNullSafe(F.col("_known")), "left_anti")
    if not new.isEmpty():
        delivery = uuid.uuid4().hex
        decided = decide(read_credit_table(base, out_dir), new, basics, names).checkpoint(eager=True)
        accepted = new.join(decided.where("accepted").select("batch_no"), "batch_no", "left_semi")
        accepted.select("batch_no", *CREDIT_COLUMNS).write.parquet(f"{out_dir}/appended/delivery={delivery}")
        # One row per batch in a single file, so that the delivery's decisions appear together or not at all.
        decided.withColumn("delivery", F.lit(delivery)).coalesce(1).write.mode("append").parquet(f"{out_dir}/decisions")
    return _decision_log(spark, out_dir).drop("delivery")


def read_credit_table(base: DataFrame, out_dir: str) -> DataFrame:
    """The credit table after the appends: base rows plus every accepted batch."""
    spark = base.sparkSession
    schema = StructType([*CREDIT_BATCHES.fields]).add("delivery", StringType())
    try:
        appended = spark.read.schema(schema).parquet(f"{out_dir}/appended")
    except AnalysisException:  # nothing was delivered yet
        return base.select(*CREDIT_COLUMNS)
    accepted = _decision_log(spark, out_dir).where("accepted").select("delivery", "batch_no")
    return base.select(*CREDIT_COLUMNS).unionByName(appended.join(accepted, ["delivery", "batch_no"], "left_semi").select(*CREDIT_COLUMNS))
