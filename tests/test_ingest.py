"""CSV ingestion checked against a plain-Python reading of the same rules."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from row_checks import assert_same_rows
from fareflow.functions.parsing import parse_timestamp_ntz
from fareflow.schema import TRIP_FIELDS, ZONE_FIELDS
from fareflow.sources.csv_lines import parse_trip_lines, parse_zone_lines
from fareflow.sources.files import read_trip_csv, read_zone_csv, write_report
from fareflow.sources.tables import read_lines_table

INT_RE = re.compile(r"^[+-]?[0-9]+$")
DEC_RE = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
TS_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")


def _convert(text, kind):
    if text is None or text == "":
        return None
    name = type(kind).__name__
    if name == "StringType":
        return text
    t = text.strip(" ")
    if name == "IntegerType":
        if not INT_RE.match(t):
            return None
        v = int(t)
        return v if -(2**31) <= v < 2**31 else None
    if name == "DoubleType":
        return float(t) if DEC_RE.match(t) else None
    if name == "TimestampNTZType":
        if not TS_RE.match(t):
            return None
        try:
            return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    raise TypeError(name)


def _brute_parse(line, fields):
    line = line[:-1] if line.endswith("\r") else line
    values = next(csv.reader([line]))
    values = (values + [None] * len(fields))[: len(fields)]
    return tuple(_convert(v, t) for v, (_, t) in zip(values, fields))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lines(request, spark, data_root):
    return read_lines_table(spark, f"{data_root}/{request.param}/raw_csv_lines.parquet")


def test_trip_lines_match_plain_reading(lines):
    raw = lines.where("path LIKE 'trips/%'").collect()
    expected = [
        (r["path"], r["line_no"], *_brute_parse(r["line"], TRIP_FIELDS))
        for r in raw
        if r["line_no"] > 1 and r["line"].rstrip("\r") != ""
    ]
    got = parse_trip_lines(lines)
    assert got.columns == ["path", "line_no"] + [n for n, _ in TRIP_FIELDS]
    assert_same_rows(got.collect(), expected)


def test_zone_lines_match_plain_reading(lines):
    raw = lines.where("path = 'lookup/zone_lookup.csv'").collect()
    expected = [_brute_parse(r["line"], ZONE_FIELDS) for r in raw if r["line_no"] > 1 and r["line"].rstrip("\r") != ""]
    got = parse_zone_lines(lines).collect()
    assert_same_rows(got, expected)
    names = {r["location_id"]: r["zone"] for r in got}
    assert names[265] == "NA" and names[264] == "NV"
    assert any("," in (z or "") for z in names.values())


def test_edge_lines(spark):
    # Made-up lines covering each malformation the ingest must absorb.
    rows = [
        ("trips/x.csv", 1, "VendorID,pickup,dropoff"),
        ("trips/x.csv", 2, "1,2017-03-12 01:50:00,2017-03-12 03:10:00,1,2.5,1,N,26,46,1,10,0.5,0.5,1,0,0.3,12.3\r"),
        ("trips/x.csv", 3, ""),
        ("trips/x.csv", 4, "\r"),
        ("trips/x.csv", 5, "abc,2017-02-30 10:00:00,not a time, 3 ,1.5.2,1.0,Y,N/A,,1,+2.5,1e1,x,,,,"),
        ("trips/x.csv", 6, "2,2017-01-01 00:00:00"),
        ("trips/x.csv", 7, "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,"
                           "RatecodeID,store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,"
                           "extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount"),
        ("trips/x.csv", 8, "1,2017-01-01 00:00:00,2017-01-01 00:01:00,1,1,1,N,1,1,1,1,1,1,1,1,1,1,extra,fields"),
        ("trips/x.csv", 9, "1,2017-01-01 23:59:60,2017-01-01 24:00:00,1,1,1, N ,1,1,1,1,1,1,1,1,1,1"),
    ]
    df = spark.createDataFrame(rows, "path string, line_no long, line string")
    got = {r["line_no"]: r for r in parse_trip_lines(df).collect()}
    assert set(got) == {2, 5, 6, 7, 8, 9}
    assert got[9]["pickup_ts"] is None and got[9]["dropoff_ts"] is None
    assert got[9]["store_and_fwd_flag"] == " N "
    assert got[2]["pickup_ts"] == dt.datetime(2017, 3, 12, 1, 50)
    assert got[2]["total_amount"] == 12.3
    r5 = got[5]
    assert r5["vendor_id"] is None and r5["pickup_ts"] is None and r5["dropoff_ts"] is None
    assert r5["passenger_count"] == 3 and r5["trip_distance"] is None and r5["rate_code_id"] is None
    assert r5["store_and_fwd_flag"] == "Y" and r5["pu_location_id"] is None and r5["do_location_id"] is None
    assert r5["fare_amount"] == 2.5 and r5["extra"] == 10.0 and r5["mta_tax"] is None
    assert got[6]["vendor_id"] == 2 and got[6]["dropoff_ts"] is None and got[6]["total_amount"] is None
    header = got[7]
    assert header["store_and_fwd_flag"] == "store_and_fwd_flag"
    assert all(header[n] is None for n, _ in TRIP_FIELDS if n != "store_and_fwd_flag")
    assert got[8]["total_amount"] == 1.0


def test_csv_files_round_trip(spark, lines, workdir):
    """Trip and zone CSV files read by position with a fixed schema."""
    trip_rows = parse_trip_lines(lines).drop("path", "line_no")
    trips_dir = f"{workdir}/trips"
    write_report(trip_rows, trips_dir, single_file=True)
    back = read_trip_csv(spark, trips_dir)
    assert back.columns == [n for n, _ in TRIP_FIELDS]
    assert_same_rows(back.collect(), trip_rows.collect())
    zones = parse_zone_lines(lines)
    zones_dir = f"{workdir}/zones"
    write_report(zones, zones_dir, single_file=True)
    assert_same_rows(read_zone_csv(spark, zones_dir).collect(), zones.collect())


def test_single_file_keeps_the_order_of_rows_worked_out_in_parallel(spark, workdir):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        groups = spark.range(5000).groupBy((F.col("id") % 700).alias("k")).count().withColumn("task", F.spark_partition_id())
        write_report(groups.orderBy(F.col("k").desc()), f"{workdir}/r", single_file=True)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    [part] = [n for n in os.listdir(f"{workdir}/r") if n.startswith("part-")]
    with open(f"{workdir}/r/{part}") as lines:
        rows = [line.split(",") for line in lines.read().split()[1:]]
    assert [int(r[0]) for r in rows] == list(range(699, -1, -1))
    assert len({r[2] for r in rows}) > 1  # groups were formed in several tasks


def test_times_are_parsed_with_one_pattern(spark):
    """Filters and calendar columns repeat the expression of a time, so it has to stay cheap. The times are made up."""
    at = dt.datetime(2016, 2, 29, 23, 59, 59)
    texts = {"2016-02-29 23:59:59": at, "2016-02-29 23:59:59\n": at, "2017-02-29 00:00:00": None, "2017-01-01 23:59:60": None,
             "2017-01-01 24:00:00": None, " 2017-01-01 00:00:00": None, "2017-01-01 00:00:00Z": None, "2017-01-01": None, None: None}
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_timestamp_ntz("t").alias("ts"))
    assert {r["t"]: r["ts"] for r in df.collect()} == texts
    plan = df._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("rlike") + plan.count("regexp_extract") == 1
