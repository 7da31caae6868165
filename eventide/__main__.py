"""Command line: run one batch job over a folder of landed tables.

    spark-submit --py-files eventide.zip eventide/__main__.py JOB INPUT_DIR OUTPUT_PATH
    python -m eventide feature_log /data/landed /data/out/feature_log --format json

``JOB`` is any job of :mod:`eventide.plans.batch` (``python -m eventide --list``
prints them).  The result is written to ``OUTPUT_PATH`` (Parquet by default).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from eventide.plans import batch


def jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(batch, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == batch.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventide", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("input_dir", nargs="?", help="folder holding the landed tables")
    parser.add_argument("output_path", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "append"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in available or not args.input_dir or not args.output_path:
        parser.error("give a known JOB, INPUT_DIR and OUTPUT_PATH (see --list)")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"eventide-{args.job}").getOrCreate()
    result = available[args.job](spark, args.input_dir)
    result.write.mode(args.mode).format(args.format).save(args.output_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
