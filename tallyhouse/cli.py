"""Command line for the daily batch, for use with ``spark-submit``.

    spark-submit --py-files tallyhouse.zip tallyhouse/cli.py run --date 2026-02-10 \\
        --zones s3://bucket/zones --database sales --jdbc-url jdbc:mysql://db/sales --jdbc-table raw_sales \\
        --drop-path 's3://bucket/drops/{date}.csv'

Stages: ``land``, ``validate``, ``transform``, ``aggregate``, ``load`` run one stage of a date; ``run`` runs
them all (``--start-at`` resumes a stopped run); ``backfill`` runs a range of dates in one set-based job.
Instead of a database and drop folder, ``--orders-archive`` and ``--drops-archive`` replay dates from
Parquet archives of both channels. The warehouse tables' files lie under ``--warehouse``, by default the
folder ``warehouse`` of the zones, so each day's run adds to what earlier applications loaded. A failing quality gate exits with status 1 after writing the quarantine.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import sys

from pyspark.sql import SparkSession

from tallyhouse.plans import daily, merge
from tallyhouse.plans.config import BatchConfig, Sources, Warehouse, archived_sources, csv_drop_source
from tallyhouse.schemas import ORDER_SOURCE_COLUMNS
from tallyhouse.sources.jdbc import read_jdbc_snapshot
from tallyhouse.sources.zones import Zones

STAGE_STEPS = {
    "land": ("land", "land"),
    "validate": ("validate", "validate"),
    "transform": ("transform", "transform"),
    "aggregate": ("aggregate", "aggregate"),
    "load": ("load_region", "load_region_product"),
}


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="tallyhouse")
    p.add_argument("command", choices=[*STAGE_STEPS, "run", "backfill"])
    p.add_argument("--date", type=dt.date.fromisoformat, help="run date (yyyy-MM-dd)")
    p.add_argument("--end", type=dt.date.fromisoformat, help="last date of a backfill, inclusive")
    p.add_argument("--zones", required=True, help="root folder of the stage zones")
    p.add_argument("--database", default=None, help="catalog database of the warehouse tables")
    p.add_argument("--warehouse", help="folder of the warehouse tables (default: warehouse, under the zones)")
    p.add_argument("--max-reject-pct", type=float, default=5.0)
    p.add_argument("--start-at", choices=daily.STAGES, default=daily.STAGES[0])
    p.add_argument("--jdbc-url")
    p.add_argument("--jdbc-table", default="raw_sales")
    p.add_argument("--jdbc-ranges", type=int, default=8, help="parallel range reads over order_id")
    p.add_argument("--drop-path", help="path of a day's CSV drop, with {date} for the run date")
    p.add_argument("--orders-archive", help="Parquet archive of database extracts, with run_date")
    p.add_argument("--drops-archive", help="Parquet archive of file drops, with drop_date")
    args = p.parse_args(argv)
    if args.date is None:
        p.error("--date is required")
    return args


def sources_for(spark: SparkSession, args: argparse.Namespace) -> tuple[Sources, tuple | None]:
    if args.orders_archive and args.drops_archive:
        orders, drops = spark.read.parquet(args.orders_archive), spark.read.parquet(args.drops_archive)
        return archived_sources(orders, drops), (orders, drops)
    if not (args.jdbc_url and args.drop_path):
        raise SystemExit("give --jdbc-url and --drop-path, or --orders-archive and --drops-archive")

    def orders(spark: SparkSession, day: dt.date):
        return read_jdbc_snapshot(spark, args.jdbc_url, args.jdbc_table, ORDER_SOURCE_COLUMNS, "order_id", args.jdbc_ranges)

    drops = csv_drop_source(lambda day: args.drop_path.format(date=day.isoformat()))
    return Sources(orders=orders, drops=drops), None


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"tallyhouse-{args.command}").getOrCreate()
    location = args.warehouse or f"{args.zones.rstrip('/')}/warehouse"
    cfg = BatchConfig(Zones(args.zones), Warehouse(database=args.database, location=location), args.max_reject_pct)
    sources, archives = sources_for(spark, args)
    try:
        if args.command == "backfill":
            if archives is None:
                result = daily.backfill_run_dates(spark, cfg, sources, args.date, args.end or args.date)
                failed = result.failed_dates
            else:
                failed = merge.backfill_range(spark, cfg, *archives, args.date, args.end or args.date).failed_dates
            if failed:
                logging.getLogger("tallyhouse").warning("dates failing their gate: %s", ", ".join(failed))
        elif args.command == "run":
            daily.daily_run(spark, cfg, sources, args.date, start_at=args.start_at)
        else:
            first, last = STAGE_STEPS[args.command]
            daily.daily_run(spark, cfg, sources, args.date, start_at=first, stop_after=last)
    except daily.QualityGateFailed as failed:
        logging.getLogger("tallyhouse").error("%s", failed)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
