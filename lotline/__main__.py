"""Command line: run one job over a folder of tables.

    python -m lotline list
    python -m lotline particle_two_hour_peaks --tables /data/fab --out /out/peaks
    python -m lotline run_bar_thickness --tables /data/fab --out /share/bar --marks /share/marks

A query job writes its result as Parquet to ``--out`` (a new folder); a ``run_*`` job
publishes its documents or CSV batches (with pointers, rejects and marks)
below ``--out``. Its look-back spans refer to ``--as-of``, by default now.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from lotline.plans import (
    coating, epitaxy, facet, files, jobs, monitoring, particle, publish, quality, scribe, serials, sputter, web, workbooks,
)
from lotline.sinks.state import MarkStore
from lotline.sources.tables import Tables

MODULES = (particle, sputter, serials, facet, scribe, coating, epitaxy, workbooks, files, web, quality, publish, monitoring)


def query_jobs() -> dict:
    """Every entry point of the job modules: public functions of (spark, base_dir)."""
    out = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]:
                out[name] = fn
    return out


def run_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction) if name.startswith("run_")}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lotline", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="a job name, or 'list'")
    parser.add_argument("--tables", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--marks", help="folder of saved progress marks (run_* jobs)")
    parser.add_argument("--run-id", help="name of this run's batch (jobs that write one batch per run)")
    parser.add_argument("--as-of", help="run time, such as '2026-12-16 00:00:00' (run_* jobs; default: now)")
    parser.add_argument("--workbooks", help="folder of the log workbooks (run_log_workbooks)")
    args = parser.parse_args(argv)
    queries, runs = query_jobs(), run_jobs()
    if args.job == "list":
        print("\n".join(sorted(queries) + sorted(runs)))
        return
    if not args.tables or not args.out:
        parser.error("--tables and --out are required")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"lotline {args.job}").getOrCreate()
    if args.job in runs:
        fn = runs[args.job]
        takes = inspect.signature(fn).parameters
        if "workbook_dir" in takes and not args.workbooks:
            parser.error("--workbooks is required")
        given = {"marks": args.marks and MarkStore(args.marks), "run_id": args.run_id, "workbook_dir": args.workbooks}
        as_of = args.as_of or dt.datetime.now().strftime("%Y-%m-%d %H:%M:%S")
        fn(Tables(spark, args.tables), args.out, as_of, **{k: v for k, v in given.items() if k in takes and v})
    elif args.job in queries:
        queries[args.job](spark, args.tables).write.parquet(args.out)
    else:
        parser.error(f"unknown job {args.job!r}; try 'list'")


if __name__ == "__main__":
    main()
