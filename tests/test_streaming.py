"""Streaming jobs over files that the tests write in waves, with restarts.

The trips in the late-arrival test are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from row_checks import assert_same_rows
from fareflow.operators.prepare import prepare_trips
from fareflow.plans import reports
from fareflow.schema import TRIP_FIELDS, TRIP_SCHEMA, ZONE_SCHEMA
from fareflow.sources.csv_lines import parse_trip_lines
from fareflow.sources.tables import load_trips, load_zones, read_lines_table
from fareflow.streaming import ingest, late, windows

D = dt.datetime


def _write_csv_files(lines, paths, landing):
    key = F.regexp_replace("path", "[^A-Za-z0-9]", "_").alias("source_file")
    (lines.where(F.col("path").isin(*paths)).select(key, "line_no", "line").repartition("source_file")
     .sortWithinPartitions("source_file", "line_no").drop("line_no")
     .write.mode("append").partitionBy("source_file").text(landing))


def test_csv_ingest_survives_restart(spark, sf001, workdir):
    lines = read_lines_table(spark, f"{sf001}/raw_csv_lines.parquet").where(F.col("path").startswith("trips/"))
    paths = sorted(r[0] for r in lines.select("path").distinct().collect())
    zones = load_zones(spark, sf001)
    for wave in (paths[1::2], paths[0::2]):
        _write_csv_files(lines, wave, f"{workdir}/landing")
        ingest.start_trip_ingest(spark, f"{workdir}/landing", zones, f"{workdir}/table", f"{workdir}/ckpt",
                                 available_now=True, max_files_per_trigger=2).awaitTermination()
    # A third start with no new files must add nothing.
    ingest.start_trip_ingest(spark, f"{workdir}/landing", zones, f"{workdir}/table", f"{workdir}/ckpt",
                             available_now=True).awaitTermination()
    got = ingest.read_ingested(spark, f"{workdir}/table")
    expected = prepare_trips(parse_trip_lines(lines).drop("path", "line_no"), zones)
    assert got.columns == expected.columns
    assert_same_rows(got.collect(), expected.collect())


@pytest.fixture(scope="module")
def trip_waves(spark, sf0001):
    return load_trips(spark, sf0001), load_zones(spark, sf0001)


def _stream_in_waves(spark, trips, zones, workdir, start):
    month = F.coalesce(F.month("pickup_ts"), F.lit(0))
    for k, part in enumerate((trips.where(month > 6), trips.where(month <= 6))):
        part.write.parquet(f"{workdir}/source/wave-{k}")
        stream = windows.trip_table_stream(spark, f"{workdir}/source", max_files_per_trigger=1)
        start(stream, zones, f"{workdir}/log", f"{workdir}/ckpt", available_now=True).awaitTermination()
    return f"{workdir}/log"


def test_hourly_windows_count_late_rows_in_their_window(spark, trip_waves, workdir):
    trips, zones = trip_waves
    log = _stream_in_waves(spark, trips, zones, workdir, windows.start_hourly_borough_pickups)
    got = windows.current_hourly_borough_pickups(spark, log)
    t = prepare_trips(trips, zones)
    expected = t.groupBy(F.date_trunc("hour", "pickup_ts").cast("timestamp_ntz").alias("ws"), "pu_borough").count()
    assert got.columns == ["window_start", "window_end", "pu_borough", "trip_count"]
    assert_same_rows([(r[0], r[2], r[3]) for r in got.collect()], [tuple(r) for r in expected.collect()])
    assert got.where(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 1 HOUR")).count() == 0


def test_running_ranking_equals_batch_ranking(spark, trip_waves, workdir):
    trips, zones = trip_waves
    log = _stream_in_waves(spark, trips, zones, workdir, windows.start_zone_ranking)
    got = windows.current_zone_ranking(spark, log)
    assert_same_rows(got.collect(), reports.pickup_zones(prepare_trips(trips, zones)).collect())


def _trip(ts, zone=1):
    base = {"vendor_id": 1, "pickup_ts": ts, "dropoff_ts": ts + dt.timedelta(minutes=5), "passenger_count": 1,
            "trip_distance": 1.0, "rate_code_id": 1, "store_and_fwd_flag": "N", "pu_location_id": zone,
            "do_location_id": zone, "payment_type": 1}
    return tuple(base.get(n, 1.0) for n, _ in TRIP_FIELDS)


def test_watermark_routes_stragglers_to_late_table(spark, workdir):
    zones = spark.createDataFrame([(1, "A", "a", None), (2, "B", "b", None)], ZONE_SCHEMA)
    waves = [
        [_trip(D(2017, 3, 1, 10, 10)), _trip(D(2017, 3, 1, 10, 40)), _trip(D(2017, 3, 1, 11, 20), 2),
         _trip(D(2017, 3, 1, 12, 0))],
        [_trip(D(2017, 3, 1, 12, 30)), _trip(D(2017, 3, 1, 10, 15)), _trip(D(2017, 3, 1, 11, 30))],
        [_trip(D(2017, 3, 1, 14, 5)), _trip(D(2017, 3, 1, 11, 50), 2), _trip(D(2017, 3, 1, 11, 10))],
    ]
    for k, rows in enumerate(waves):
        spark.createDataFrame(rows, TRIP_SCHEMA).coalesce(1).write.parquet(f"{workdir}/source/wave-{k}")
        stream = windows.trip_table_stream(spark, f"{workdir}/source")
        late.start_late_trip_counts(stream, zones, f"{workdir}/job", f"{workdir}/ckpt",
                                    available_now=True).awaitTermination()
    closed = {(r["window_start"], r["pu_borough"]): r["trip_count"] for r in late.closed_windows(spark, f"{workdir}/job").collect()}
    # Wave 1 is read with no watermark and leaves it at 11:00 (closing
    # 10:00-11:00); wave 2 is read at 11:00 (10:15 is late) and leaves 11:30;
    # wave 3 is read at 11:30, when 11:00-12:00 is still open, so 11:10 and
    # 11:50 count, and leaves 13:05, closing 11:00-12:00 and 12:00-13:00.
    assert closed == {
        (D(2017, 3, 1, 10), "A"): 2,
        (D(2017, 3, 1, 11), "B"): 2,
        (D(2017, 3, 1, 11), "A"): 2,
        (D(2017, 3, 1, 12), "A"): 2,
    }
    late_rows = sorted(r["pickup_ts"] for r in late.late_trips(spark, f"{workdir}/job").collect())
    assert late_rows == [D(2017, 3, 1, 10, 15)]


def test_streaming_command_line(spark, sf0001, workdir):
    from fareflow.streaming.__main__ import main

    load_trips(spark, sf0001).write.parquet(f"{workdir}/source/part-0")
    assert main(["ranking", "--source", f"{workdir}/source", "--zones", f"{sf0001}/taxi_zones.parquet",
                 "--out", f"{workdir}/log", "--checkpoint", f"{workdir}/ckpt", "--available-now"]) == 0
    got = windows.current_zone_ranking(spark, f"{workdir}/log")
    expected = reports.pickup_zones(prepare_trips(load_trips(spark, sf0001), load_zones(spark, sf0001)))
    assert_same_rows(got.collect(), expected.collect())


def test_replayed_batches_leave_tables_unchanged(spark, workdir):
    zones = spark.createDataFrame([(1, "A", "a", None)], ZONE_SCHEMA)
    first = prepare_trips(spark.createDataFrame(
        [_trip(D(2017, 3, 1, 10, 10)), _trip(D(2017, 3, 1, 12, 30))], TRIP_SCHEMA), zones)
    second = prepare_trips(spark.createDataFrame(
        [_trip(D(2017, 3, 1, 14, 5)), _trip(D(2017, 3, 1, 10, 20))], TRIP_SCHEMA), zones)
    route = late.late_trip_router(f"{workdir}/job")
    route(first, 0)
    route(first, 0)  # a retried batch runs again with the same id
    route(second, 1)
    route(second, 1)
    closed = {(r["window_start"], r["pu_borough"]): r["trip_count"] for r in late.closed_windows(spark, f"{workdir}/job").collect()}
    assert closed == {(D(2017, 3, 1, 10), "A"): 1, (D(2017, 3, 1, 12), "A"): 1}
    assert [r["pickup_ts"] for r in late.late_trips(spark, f"{workdir}/job").collect()] == [D(2017, 3, 1, 10, 20)]

    write = windows.changelog_writer(f"{workdir}/log")
    counts = windows.hourly_borough_pickups(first)
    write(counts, 0)
    write(counts, 0)
    got = windows.current_hourly_borough_pickups(spark, f"{workdir}/log").collect()
    assert sorted(r["trip_count"] for r in got) == [1, 1]


def test_late_trip_job_holds_counts_and_not_trips(spark, workdir, monkeypatch):
    """A batch is read again for its late trips, if it has any; only its counts are kept in memory."""
    zones = spark.createDataFrame([(1, "A", "a", None)], ZONE_SCHEMA)
    trips = prepare_trips(spark.createDataFrame([_trip(D(2017, 3, 1, 10, 10)), _trip(D(2017, 3, 1, 12, 30))], TRIP_SCHEMA), zones)
    held, persist = [], type(trips).persist

    def noted(df, *args):
        held.append(df.columns)
        return persist(df, *args)

    monkeypatch.setattr(type(trips), "persist", noted)
    late.late_trip_router(f"{workdir}/job")(trips, 0)
    assert held == [["window_start", "window_end", "pu_borough", "trip_count", "latest"]]
    assert [r["trip_count"] for r in late.closed_windows(spark, f"{workdir}/job").collect()] == [1]
    assert late.late_trips(spark, f"{workdir}/job").count() == 0


def test_backfilled_files_with_old_timestamps_are_read(spark, workdir):
    import os
    import time as _time

    zones = spark.createDataFrame([(1, "A", "a", None)], ZONE_SCHEMA)
    spark.createDataFrame([_trip(D(2017, 5, 1, 9, 0))], TRIP_SCHEMA).coalesce(1).write.parquet(f"{workdir}/source/new")
    stream = windows.trip_table_stream(spark, f"{workdir}/source")
    windows.start_zone_ranking(stream, zones, f"{workdir}/log", f"{workdir}/ckpt", available_now=True).awaitTermination()
    spark.createDataFrame([_trip(D(2017, 1, 1, 9, 0))] * 2, TRIP_SCHEMA).coalesce(1).write.parquet(f"{workdir}/source/old")
    month_ago = _time.time() - 60 * 86400
    for name in os.listdir(f"{workdir}/source/old"):
        os.utime(f"{workdir}/source/old/{name}", (month_ago, month_ago))
    stream = windows.trip_table_stream(spark, f"{workdir}/source")
    windows.start_zone_ranking(stream, zones, f"{workdir}/log", f"{workdir}/ckpt", available_now=True).awaitTermination()
    assert [r["trip_count"] for r in windows.current_zone_ranking(spark, f"{workdir}/log").collect()] == [3]
