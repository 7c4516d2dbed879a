"""Run one job from the command line.

    python -m ledgerlake <job> <source_dir> [--show N] [--output PATH]
    spark-submit --py-files ledgerlake.zip ledgerlake/cli.py <job> <source_dir> ...

``--output`` writes the result as Parquet to a new path (an existing path is
an error, never overwritten); otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import os

from pyspark.sql import SparkSession

from ledgerlake import jobs
from ledgerlake.session import configured


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
        and not any(p.kind is p.VAR_KEYWORD for p in inspect.signature(fn).parameters.values())
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlake", description="Run a ledgerlake job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir", help="folder holding order_lines, customer_sheet, ... as Parquet")
    parser.add_argument("--output", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    # A batch run needs no web UI; Spark's event log keeps stage timings.
    builder = SparkSession.builder.appName(f"ledgerlake-{args.job}").config("spark.ui.enabled", "false")
    spark = configured(builder, os.cpu_count() or 8).getOrCreate()
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
