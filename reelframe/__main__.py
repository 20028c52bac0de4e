"""Command line: ``python -m reelframe JOB DATA_DIR [--show N] [--out PATH]``.

Runs one job of ``reelframe.jobs`` on the tables in DATA_DIR and prints the
first rows, or writes the whole result as Parquet with ``--out``.  Set
``spark.checkpoint.dir`` (for example through ``--shared``) to the folder
where jobs may store intermediate tables.
"""

from __future__ import annotations

import argparse
import inspect

from reelframe import jobs
from reelframe.session import build_session


def available_jobs() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m reelframe", description="Run one catalogue job.")
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("data_dir")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shared", help="shared folder for stored intermediate tables (spark.checkpoint.dir)")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.shared:
        spark.sparkContext.setCheckpointDir(args.shared)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
