"""Command line for schedulers: ``python -m coursepulse nightly --tables DIR --store DIR``.

Runs one night's batch on the stored marts: extract, transform, load. It prints how many rows each table got.
The exit status is 0 if every step finished, and 1 if one failed; no later step starts then, the run date
stays unrecorded, and the same command can simply be run again.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import sys

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from coursepulse.plans import nightly as night, refresh
from coursepulse.sources import warehouse
from coursepulse.sources.tables import read_table

log = logging.getLogger("coursepulse")


def nightly(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the sales marts, then the hour-of-day mart, for one run date."""
    sales_store = refresh.SalesStore(f"{options.store}/sales", options.database)
    if options.database:
        warehouse.ensure_database(spark, options.database, f"{options.store}/warehouse")
    ledger = night.run_night(spark, read_table(spark, options.tables, "course_sales"), sales_store, options.run_date)
    for row in ledger.collect():
        print(f"{row.step}\t{row.table_name}\t{row.row_count}")
    refresh.refresh_hourly_traffic(spark, read_table(spark, options.tables, "user_connections"),
                                   f"{options.store}/hourly_traffic", [options.run_date])


def main(arguments: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="coursepulse", description="Nightly jobs of the course marts.")
    commands = parser.add_subparsers(required=True)
    job = commands.add_parser("nightly", help="refresh the stored marts with the rows of the day before")
    job.add_argument("--tables", required=True, help="folder with one Parquet table per raw table")
    job.add_argument("--store", required=True, help="shared folder of the stored marts, the same every night")
    job.add_argument("--run-date", type=dt.date.fromisoformat, default=dt.date.today(), help="default: today")
    job.add_argument("--database", help="also load the marts as tables of this database")
    job.set_defaults(run=nightly)
    options = parser.parse_args(arguments)
    logging.basicConfig(level=logging.INFO)
    try:
        options.run(SparkSession.builder.appName("coursepulse").getOrCreate(), options)
    except (PySparkException, refresh.RefreshError, OSError, ValueError) as failure:
        log.error("the job failed: %s", failure)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
