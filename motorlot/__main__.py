"""Command line: ``python -m motorlot list``, ``run JOB TABLES OUT``, ``explain JOB TABLES``,
``ingest SNAPSHOTS STORE`` or ``search STORE``.

``TABLES`` is a folder of ``<table>.parquet`` files; the job's result is
written to ``OUT`` as Parquet.  ``STORE`` is the folder of a listings store that
lasts: each ingest adds to it, and searches look through its current listings.
Spark settings come from the environment (``spark-submit`` options or
``SPARK_*`` variables) as usual.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import functions as F

from motorlot.operators.search import SearchSpec, search_current
from motorlot.operators.store import ListingStore
from motorlot.plans.catalog import jobs
from motorlot.session import get_session, use_utc
from motorlot.sources.feeds import read_feeds


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="motorlot")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding <table>.parquet files")
    run.add_argument("out", help="where to write the result (Parquet)")
    run.add_argument("--master", default=None)
    explain = sub.add_parser("explain", help="print a job's physical plan (jobs that write still run their writes)")
    explain.add_argument("job")
    explain.add_argument("tables", help="folder holding <table>.parquet files")
    explain.add_argument("--master", default=None)
    load = sub.add_parser("ingest", help="add feed snapshots to a lasting listings store")
    load.add_argument("snapshots", help="feed snapshots (Parquet)")
    load.add_argument("store", help="folder of the store; made by the first run")
    load.add_argument("--master", default=None)
    find = sub.add_parser("search", help="newest listings of a store that meet all conditions")
    find.add_argument("store", help="folder of the store")
    find.add_argument("--brands", help="brand names; any of their words may match")
    for name in ("year-from", "year-to", "price-from", "price-to"):
        find.add_argument(f"--{name}", type=float)
    find.add_argument("--period", type=int, default=1)
    find.add_argument("--unit", choices=["DAYS", "WEEKS", "MONTHS"], default="DAYS")
    find.add_argument("--now", help="end of the period in UTC (by default the present)")
    find.add_argument("--limit", type=int, default=20)
    find.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.command in ("ingest", "search"):
        spark = get_session(f"motorlot-{args.command}", master=args.master)
        use_utc(spark)
        store = ListingStore(spark, args.store)
        if args.command == "ingest":
            version = store.ingest(read_feeds(spark, args.snapshots))
            store.history().where(F.col("version") == version).drop("added", "current").show()
            return 0
        current = store.current()
        if current is None:
            parser.error(f"no listings in {args.store!r}; ingest some first")
        spec = SearchSpec(args.brands, None, args.year_from, args.year_to, args.price_from, args.price_to, args.period, args.unit, args.limit)
        search_current(current, spec, args.now or F.current_timestamp()).show(args.limit, truncate=False)
        return 0
    catalog = jobs()
    if args.command == "list":
        for name, fn in sorted(catalog.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in catalog:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = get_session(f"motorlot-{args.job}", master=args.master)
    result = catalog[args.job](spark, args.tables)
    if args.command == "explain":
        result.explain("formatted")
        return 0
    result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
