"""Run a tidepool job from the command line.

    python -m tidepool list
    python -m tidepool run category_summary_per_minute --tables /data/landed --out /data/reports/summary

The session comes from ``spark-submit`` or the defaults of the environment;
``spark.checkpoint.dir`` must name a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from tidepool.plans import console, contracts, devices, generators, purchases, sales, sensors, telemetry, users
from tidepool.sources import logs
from tidepool.streaming import sales as sales_streams
from tidepool.streaming import sinks, temperature

JOB_MODULES = [logs, sales, telemetry, devices, sensors, console, purchases, users, generators, contracts,
               sales_streams, sinks, temperature]
HELPERS = {"read_table", "distinct_records", "registry", "decoded_readings", "readings", "v1_readings", "user_records"}


def jobs() -> dict:
    """Every public ``(spark, tables_dir)`` job of the job modules, by name."""
    import inspect

    found = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or name in HELPERS or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            takes_tables = [p.name for p in params[:2]] == ["spark", "tables_dir"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if takes_tables and rest_optional and sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame"):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidepool")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:34s} {summary[0] if summary else ''}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; see 'list'", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tidepool-{args.job}").getOrCreate()
    available[args.job](spark, args.tables).write.mode("errorifexists").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
