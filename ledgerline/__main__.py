"""Run a job by name: ``python -m ledgerline JOB TABLES_DIR [--out PATH] [--show N]``.

Jobs are the functions of :mod:`ledgerline.plans` that take a session and a
folder of tables.  ``--out`` writes the result as Parquet; otherwise the
first rows are shown.  ``python -m ledgerline --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect

from ledgerline.plans import archive, audit, events, ingest, objects, relay, retail, streams
from ledgerline.session import build_session

PLAN_MODULES = (archive, audit, events, ingest, objects, relay, retail, streams)


def jobs() -> dict:
    """Every plan function whose first parameters are (spark, tables_dir)."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ledgerline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables folder; see --list")
    spark = build_session(args.master)
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
