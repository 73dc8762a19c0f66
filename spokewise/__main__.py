"""Command line: run one job over a folder of feed tables, or a whole refresh.

    python -m spokewise jobs
    python -m spokewise run enrich_usage --tables /data/feeds --out /data/out/enriched
    spark-submit --py-files spokewise.zip spokewise/__main__.py refresh --tables s3://bucket/feeds \
        --warehouse s3://bucket/warehouse [--now 2025-03-01T00:00:00]

``run`` writes the job's result as Parquet to ``--out`` (or shows its first rows).
``refresh`` continues from the targets that the last refresh left in ``--warehouse``,
and first finishes a refresh that stopped there.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil

import spokewise.plans
from spokewise.session import build_session

SUFFIX = "_from_tables"


def table_jobs() -> dict:
    """Every ``<name>_from_tables(spark, tables_dir)`` function of ``spokewise.plans``."""
    jobs = {}
    for info in pkgutil.iter_modules(spokewise.plans.__path__):
        module = importlib.import_module(f"spokewise.plans.{info.name}")
        for attr in dir(module):
            fn = getattr(module, attr)
            if attr.endswith(SUFFIX) and callable(fn) and fn.__module__ == module.__name__:
                jobs[attr[: -len(SUFFIX)]] = fn
    return jobs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="spokewise")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("jobs", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True)
    run.add_argument("--out")
    refresh = sub.add_parser("refresh", help="run or resume a full refresh")
    refresh.add_argument("--tables", required=True)
    refresh.add_argument("--warehouse", required=True)
    refresh.add_argument("--now", help="time of the refresh (UTC); the current time unless given")
    refresh.add_argument("--until")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        print("\n".join(sorted(table_jobs())))
        return
    spark = build_session()
    if args.command == "run":
        df = table_jobs()[args.job](spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(20, truncate=False)
    else:
        from spokewise.plans.refresh import feeds_from_tables, refresh_stored
        done = refresh_stored(spark, feeds_from_tables(spark, args.tables), args.warehouse, args.now, args.until)
        print("run folder", done.root)
        for step, info in sorted(done.journal.finished().items()):
            print(step, info)


if __name__ == "__main__":
    main()
