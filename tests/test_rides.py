"""Rides from meter messages and the shifts they make up: against SQL, by hand, and however the stream is cut."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from row_checks import assert_same_rows, duck_views
from fareflow.plans.shifts import TAXI_SHIFTS_SQL, taxi_shifts
from fareflow.sources.tables import METER_TABLE, table_path
from fareflow.streaming import rides


def firsts_of(spark, data_dir):
    return rides.first_messages(spark.read.parquet(table_path(data_dir, METER_TABLE)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rides_and_shifts_match_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    duck = duck_views(data_dir, ["meter_messages"])
    whole = rides.whole_rides(firsts_of(spark, data_dir)).cache()
    for found, sql in ((whole, rides.WHOLE_RIDES_SQL), (taxi_shifts(whole), TAXI_SHIFTS_SQL)):
        expected = duck.execute(sql)
        assert found.columns == [d[0] for d in expected.description]
        assert_same_rows(found.collect(), expected.fetchall())
    whole.unpersist()


def message(number, received, ride, kind, event=None):
    """A message made up for the test; times are minutes of 2017."""
    at = dt.datetime(2017, 1, 1)
    return (number, at + dt.timedelta(minutes=received), 1, ride, kind, at + dt.timedelta(minutes=received if event is None else event),
            4, None, 1.5, None, 10.0)


SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in rides.MESSAGE_FIELDS.items())


def test_each_first_message_is_in_a_ride_or_unmatched(spark, workdir):
    day = 24 * 60
    messages = [
        message(1, 0, 1, "start"), message(2, 10, 1, "end"), message(3, 11, 1, "end", 5),  # a repeated end
        message(4, 0, 2, "start"), message(5, day, 2, "end"), message(6, 0, 3, "start"), message(7, day + 1, 3, "end"),
        message(8, 50, 4, "end"), message(9, 60, 4, "start", 40), message(10, 70, 5, "end"), message(11, 80, 6, "pause"),
        message(12, 90, 7, "start"), message(13, 91, 7, "start")]
    df = spark.createDataFrame(messages, SCHEMA)
    expected = None
    # In order, backwards with a message a file, and with numbers mixed up.
    for name, order in (("all", None), ("backwards", -F.col("message_id")), ("mixed", F.xxhash64("message_id"))):
        base = f"{workdir}/{name}"
        parts = [df] if order is None else [df.where(F.col("message_id") == r[0]) for r in df.orderBy(order).select("message_id").collect()]
        for half in (parts[::2], parts[1::2]):
            for part in half:
                part.coalesce(1).write.mode("append").parquet(f"{base}/source")
            stream = rides.message_stream(spark, f"{base}/source", max_files_per_trigger=4)
            rides.start_ride_matching(stream, f"{base}/log", f"{base}/checkpoint", available_now=True).awaitTermination()
        firsts = rides.current_messages(spark, f"{base}/log")
        found = (sorted(map(tuple, rides.whole_rides(firsts).collect())), sorted(r[0] for r in rides.unmatched_messages(firsts).collect()))
        expected = expected or found
        assert found == expected
    assert [(r[0], (r[3] - r[2]).total_seconds() / 60) for r in expected[0]] == [(1, 10), (2, day), (4, 10)]
    assert expected[1] == [6, 7, 10, 12]


@pytest.mark.parametrize("last, shifts", [((269, 280), [(3, 2460)]), ((270, 280), [(2, 1800), (1, 600)])])
def test_a_pause_of_four_hours_ends_a_shift(spark, last, shifts):
    at = dt.datetime(2017, 6, 1, 8)
    rows = [(i, 5, at + dt.timedelta(minutes=a), at + dt.timedelta(minutes=b), None) for i, (a, b) in enumerate([(0, 20), (10, 30), last, (15, 12)])]
    found = taxi_shifts(spark.createDataFrame(rows, "ride_id long, taxi_id long, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, total_amount double"))
    assert [(r["ride_count"], r["occupied_seconds"]) for r in found.orderBy("shift_start").collect()] == shifts
    assert found.first()["total_sum"] is None
