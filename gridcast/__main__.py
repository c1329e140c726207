"""Command line: run a fleet job with the session ``spark-submit`` provides.

    spark-submit gridcast/__main__.py backtest --tables /data/campus [--run-dir DIR] [--blocks A,B]
    python -m gridcast forecast --tables /data/campus
    python -m gridcast fit --tables /data/campus --out /data/models/2026-06-01
    python -m gridcast promote --tables /data/campus --models /data/models/2026-05-01 --out /data/models/2026-06-01
    python -m gridcast night --tables /data/campus --out /data/nights/2026-06-01
    python -m gridcast merge-uploads --tables /data/campus --out /data/merged
    python -m gridcast stream-readings --source /landing/readings --table /data/readings --checkpoint /chk/readings

Each command prints the folder it wrote.
"""

from __future__ import annotations

import argparse
import os
import sys


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="gridcast", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("backtest", "forecast"):
        s = sub.add_parser(name, help=f"fleet {name}: series and scorecard tables")
        s.add_argument("--tables", required=True)
        s.add_argument("--run-dir", help="folder of an earlier run to resume")
        s.add_argument("--blocks", help="comma-separated short building names")
        s.add_argument("--models", help="folder with scalers, drift and networks tables")
        s.add_argument("--readings-csv", help="headered CSV files to read instead of the readings table")
    s = sub.add_parser("fit", help="fit and publish scalers, drift and networks")
    s.add_argument("--tables", required=True)
    s.add_argument("--out", required=True)
    s = sub.add_parser("promote", help="refit all models and publish the better ones")
    s.add_argument("--tables", required=True)
    s.add_argument("--models", help="folder with the models in use")
    s.add_argument("--out", required=True)
    s = sub.add_parser("night", help="merge uploads, clean the readings and forecast the next day")
    s.add_argument("--tables", required=True)
    s.add_argument("--out", required=True)
    s = sub.add_parser("merge-uploads", help="parse gateway uploads and upsert them into readings")
    s.add_argument("--tables", required=True)
    s.add_argument("--out", required=True)
    s = sub.add_parser("stream-readings", help="append new feed files to a readings table")
    s.add_argument("--source", required=True)
    s.add_argument("--table", required=True)
    s.add_argument("--checkpoint", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"gridcast-{args.command}").getOrCreate()
    if args.command in ("backtest", "forecast"):
        from gridcast.plans.fleet_run import run_fleet

        blocks = args.blocks.split(",") if args.blocks else None
        mode = "backtest" if args.command == "backtest" else "future"
        print(run_fleet(spark, args.tables, mode, args.run_dir, blocks, models_dir=args.models,
                        readings_csv=args.readings_csv))
    elif args.command == "fit":
        from gridcast.plans.training_jobs import publish_models

        print(publish_models(spark, args.tables, args.out))
    elif args.command == "promote":
        from gridcast.plans.training_jobs import promote_into, promoted_models

        promote_into(spark, args.tables, args.out, args.models)
        print(promoted_models(spark, args.out))
    elif args.command == "night":
        from gridcast.plans.cleaning_jobs import run_night

        print(run_night(spark, args.tables, args.out))
    elif args.command == "merge-uploads":
        from gridcast.plans.upload_jobs import ingest_uploads, merge_uploads_into
        from gridcast.sources import tables

        parsed, quarantine = ingest_uploads(spark, tables.read_upload_lines(spark, args.tables), args.out)
        merge_uploads_into(spark, tables.read_table(spark, args.tables, "readings"), spark.read.parquet(parsed), args.out)
        print(args.out)
    elif args.command == "stream-readings":
        from gridcast.streaming.feeds import ingest_readings

        ingest_readings(spark, args.source, args.table, args.checkpoint)
        print(os.path.abspath(args.table))
    return 0


if __name__ == "__main__":
    sys.exit(main())
