"""Readers of the typed trip, zone, raw-line and log tables (Parquet).

A data folder holds one Parquet table per name (``trip_records.parquet``,
``taxi_zones.parquet``, ``raw_csv_lines.parquet``, ``run_logs.parquet``).
Readers select only the declared columns so Catalyst can prune the rest
at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.schema import TRIP_FIELDS

TRIP_TABLE = "trip_records"
ZONE_TABLE = "taxi_zones"
RAW_LINES_TABLE = "raw_csv_lines"
RUN_LOG_TABLE = "run_logs"
METER_TABLE = "meter_messages"


def table_path(data_dir: str, name: str) -> str:
    """Path of a named table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_trip_table(spark: SparkSession, path: str) -> DataFrame:
    """Typed trips from Parquet, in the 17-column trip order.

    Timestamps are held as wall-clock ``TIMESTAMP_NTZ``.
    """
    df = spark.read.parquet(path)
    cols = []
    for name, dtype in TRIP_FIELDS:
        c = F.col(name)
        cols.append(c if df.schema[name].dataType == dtype else c.cast(dtype).alias(name))
    return df.select(*cols)


def read_zone_table(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup from Parquet: location_id, borough, zone, service_zone."""
    return spark.read.parquet(path).select("location_id", "borough", "zone", "service_zone")


def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """A table of text lines: path, line_no, line."""
    return spark.read.parquet(path).select("path", "line_no", "line")


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip table of a data folder."""
    return read_trip_table(spark, table_path(data_dir, TRIP_TABLE))


def load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup of a data folder."""
    return read_zone_table(spark, table_path(data_dir, ZONE_TABLE))


def register_views(spark: SparkSession, **tables: DataFrame) -> None:
    """Expose DataFrames to ad-hoc SQL as session views, by keyword name,
    for example ``register_views(spark, trips=raw, zones=lookup, data=t)``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
