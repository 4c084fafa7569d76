"""Run one report from the command line and write its rows.

    python -m plancast list
    python -m plancast top_anomalies /data/planning /out/top_anomalies
    python -m plancast unified_monthly_view /data/planning /out/unified --format csv

The data folder holds the raw sources as ``<name>.parquet``. The output folder
must be a new one.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from plancast.plans import audit, consolidation, forecasting, merges, reports, variance
from plancast.streaming import upserts

MODULES = (variance, consolidation, forecasting, audit, merges, reports, upserts)


def reports_by_name() -> dict:
    """Every public job of the form ``fn(spark, data_dir)`` in the plan and streaming modules."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            extra = [p for p in sig.parameters.values() if p.name not in ("spark", "data_dir")]
            if (
                list(sig.parameters)[:2] == ["spark", "data_dir"]
                and all(p.default is not inspect.Parameter.empty for p in extra)
                and sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the named report and write its rows."""
    parser = argparse.ArgumentParser(prog="python -m plancast", description=__doc__.splitlines()[0])
    parser.add_argument("report", help="report name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the raw sources")
    parser.add_argument("output", nargs="?", help="new folder to write the report to")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)

    jobs = reports_by_name()
    if args.report == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.report not in jobs or not args.data_dir or not args.output:
        parser.error("need a known report, a data folder and an output folder (see 'list')")

    from plancast.session import build_session
    from plancast.sources.sinks import export_csv, write_table

    spark = build_session(f"plancast-{args.report}", master=args.master)
    df = jobs[args.report](spark, args.data_dir)
    rows = (export_csv if args.format == "csv" else write_table)(df, args.output)
    print(f"{args.report}: {rows} rows written to {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
