"""Run one job from the command line.

    python -m tidings <job> <data_dir> [--out PATH] [--show N]

The job is looked up by name in ``tidings.plans``; its result is written as
Parquet to ``--out`` (replacing it) or the first rows are shown.  The session
comes from ``spark-submit`` or the environment; jobs that write need
``spark.checkpoint.dir`` set to a shared folder.
"""

from __future__ import annotations

import argparse
import importlib
import sys

PLAN_MODULES = ["posts", "places", "sentiment", "hashtags", "topic", "corpus", "streams"]


def find_job(name: str):
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"tidings.plans.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidings", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("data_dir", help="folder of landed Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--ui", action="store_true", help="serve Spark's web UI (off by default)")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession
    spark = (SparkSession.builder.appName(f"tidings-{args.job}")
             .config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate())
    result = find_job(args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
