"""Run a batch query over a tables folder and store its result as Parquet.

    python -m monsoon list
    python -m monsoon run <query> <tables folder> <output folder>

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are whatever ``spark-submit`` or the
environment configures.
"""

from __future__ import annotations

import argparse
import sys

from monsoon.plans import messages, quality, responses, sensors, station

BATCH_QUERIES = {
    "read_watermark": station.read_stored_watermark,
    "rows_since_watermark": station.rows_since_watermark,
    "dedupe_station_days": station.dedupe_station_days,
    "next_watermark": station.next_watermark,
    "rows_on_watermark_boundary": station.rows_on_watermark_boundary,
    "reconcile_loads": station.reconcile_loads,
    "recurring_station_keys": station.recurring_station_keys,
    "duplicate_rows_in_target": station.duplicate_rows_in_target,
    "validated_station_days": station.validated_station_days,
    "approx_distinct_keys": station.approx_distinct_keys,
    "report_lag": station.report_lag,
    "coverage_gaps": station.coverage_gaps,
    "sensor_readings": sensors.sensor_readings,
    "validated_sensor_rows": sensors.validated_sensor_rows,
    "unique_sensor_readings": sensors.unique_sensor_readings,
    "daily_sensor_summary": sensors.daily_sensor_summary,
    "landing_manifest": sensors.landing_manifest,
    "decoded_messages": messages.decoded_messages,
    "current_conditions": messages.current_conditions,
    "latest_per_city": messages.latest_per_city,
    "quarantined_messages": messages.quarantined_messages,
    "first_deliveries": messages.first_deliveries,
    "late_messages": messages.late_messages,
    "delivery_latency": messages.delivery_latency,
    "daily_city_summary": messages.daily_city_summary,
    "city_hourly_conditions": messages.city_hourly_conditions,
    "flattened_responses": responses.flattened_responses,
    "failed_responses": responses.failed_responses,
    "observation_messages": responses.observation_messages,
    "daily_quality_report": quality.daily_quality_report,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m monsoon")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch queries")
    run = sub.add_parser("run", help="run one query and write its result")
    run.add_argument("query", choices=sorted(BATCH_QUERIES))
    run.add_argument("tables", help="folder holding <table>.parquet")
    run.add_argument("output", help="new folder for the Parquet result")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(BATCH_QUERIES):
            doc = (BATCH_QUERIES[name].__doc__ or "").strip().splitlines()[0]
            print(f"{name:28} {doc}")
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"monsoon-{args.query}").getOrCreate()
    BATCH_QUERIES[args.query](spark, args.tables).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
