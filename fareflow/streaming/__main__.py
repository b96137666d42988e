"""Command line for the streaming jobs.

    python -m fareflow.streaming ingest  --landing DIR --zones PATH --table DIR --checkpoint DIR
    python -m fareflow.streaming hourly  --source DIR  --zones PATH --out DIR   --checkpoint DIR
    python -m fareflow.streaming ranking --source DIR  --zones PATH --out DIR   --checkpoint DIR
    python -m fareflow.streaming late    --source DIR  --zones PATH --out DIR   --checkpoint DIR
    python -m fareflow.streaming quiet   --source DIR               --out DIR   --checkpoint DIR
    python -m fareflow.streaming rides   --source DIR               --out DIR   --checkpoint DIR

``ingest`` reads trip CSV files arriving under the landing folder; the
other jobs read Parquet files arriving under the source folder: meter
messages for ``rides``, trips for the rest. With
``--available-now`` a job processes what is there and stops (for
scheduled runs); otherwise it runs until stopped, triggering every
``--every``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m fareflow.streaming", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for job in ("ingest", "hourly", "ranking", "late", "quiet", "rides"):
        p = sub.add_parser(job)
        p.add_argument("--landing" if job == "ingest" else "--source", dest="source", required=True)
        if job not in ("quiet", "rides"):
            p.add_argument("--zones", required=True, help="zone lookup (Parquet table or CSV file)")
            p.add_argument("--zones-format", default="parquet", choices=["parquet", "csv"])
        p.add_argument("--table" if job == "ingest" else "--out", dest="out", required=True)
        p.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
        p.add_argument("--available-now", action="store_true")
        p.add_argument("--every", default="1 minute", help="trigger interval")
        p.add_argument("--max-files-per-trigger", type=int, default=None)
    args = parser.parse_args(argv)

    from fareflow.session import build_session
    from fareflow.sources.files import read_zone_csv
    from fareflow.sources.tables import read_zone_table
    from fareflow.streaming import ingest, late, quiet, rides, windows

    spark = build_session(f"fareflow-stream-{args.job}")
    if "zones" in args:
        zones = read_zone_csv(spark, args.zones) if args.zones_format == "csv" else read_zone_table(spark, args.zones)
    common = {"available_now": args.available_now, "processing_time": args.every}
    if args.job == "ingest":
        query = ingest.start_trip_ingest(spark, args.source, zones, args.out, args.checkpoint,
                                         max_files_per_trigger=args.max_files_per_trigger, **common)
    elif args.job == "rides":
        query = rides.start_ride_matching(
            rides.message_stream(spark, args.source, args.max_files_per_trigger), args.out, args.checkpoint, **common)
    elif args.job == "quiet":
        query = quiet.start_quiet_zone_alerts(
            windows.trip_table_stream(spark, args.source, args.max_files_per_trigger), args.out, args.checkpoint, **common)
    else:
        trips = windows.trip_table_stream(spark, args.source, args.max_files_per_trigger)
        start = {"hourly": windows.start_hourly_borough_pickups, "ranking": windows.start_zone_ranking,
                 "late": late.start_late_trip_counts}[args.job]
        query = start(trips, zones, args.out, args.checkpoint, **common)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
