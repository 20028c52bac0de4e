"""Session helpers: a tuned local session and the shared work folder.

Jobs that cut lineage or store intermediate tables write into the shared folder
named by ``spark.checkpoint.dir`` (the same folder every executor can reach on
a cluster).  The folder is read from the session; callers that run without one
(tests, a laptop) set it themselves before calling a job.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "reelframe") -> SparkSession:
    """A session with adaptive execution, skew-join splitting and no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the context's checkpoint directory, else from the
    ``spark.checkpoint.dir`` setting.  Raises when neither is set, because a
    machine-local fallback would break on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir (a folder every executor can reach) before running this job")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the same run made, on whatever store it lies."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def concurrently(tasks: dict[str, Callable[[], T]]) -> dict[str, T]:
    """Run independent Spark actions at the same time, one thread per action.

    Spark accepts jobs from several threads of one session and schedules
    them side by side, so independent writes (tables that do not read each
    other) finish in the time of the slowest instead of the sum.  The first
    failure is raised after all actions end.
    """
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
