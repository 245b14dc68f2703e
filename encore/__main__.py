"""Run a report or load job from the command line.

    python -m encore genre_kpis /data/tables --out /data/out/genre_kpis
    python -m encore hourly_kpis /data/tables --show 24
    python -m encore --list

The job name is a function of ``encore.plans.reports``, ``loads``,
``plays_load`` or ``streaming_reports`` taking (spark, tables_folder). With ``--out`` the
result is written as Parquet (or CSV with ``--format csv``); otherwise the
first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from encore.plans import loads, plays_load, reports, streaming_reports
from encore.session import apply_recommended_conf
from encore.sinks.files import write_csv


def jobs() -> dict[str, object]:
    """Every public job of the plan modules that takes (spark, folder)."""
    found = {}
    for module in (reports, loads, plays_load, streaming_reports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"] and len(params) == 2:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m encore", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name; see --list")
    parser.add_argument("folder", nargs="?", help="folder holding the tables as Parquet")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            print(name)
        return
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = SparkSession.builder.appName(f"encore {args.job}").getOrCreate()
    apply_recommended_conf(spark)
    result = available[args.job](spark, args.folder)
    if args.out:
        if args.format == "csv":
            write_csv(result, args.out)
        else:
            result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
