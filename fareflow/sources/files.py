"""CSV and text files: trip and zone CSV readers, report and run-log writers.

Readers take any Hadoop-compatible path or glob (local, HDFS, object
stores). The schema is fixed in advance and never inferred: Spark binds
fields by position and skips each file's header line; every field is
first read as text and then converted with the strict parsers, so bad
cells become NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.functions.parsing import parse_as
from fareflow.schema import TRIP_FIELDS, ZONE_FIELDS
from fareflow.sources.csv_lines import CSV_TEXT_OPTIONS


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible storage
    (resolving a path for reading lists it without reading data)."""
    try:
        spark.read.format("text").load(path)
        return True
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return False
        raise


# Text form of timestamps in report files, matching the input files.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def text_schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    """All-string schema with the given column names, for positional binding."""
    return T.StructType([T.StructField(name, T.StringType(), True) for name, _ in fields])


def typed(df: DataFrame, fields: list[tuple[str, T.DataType]]) -> DataFrame:
    """Convert text columns to their types with the strict parsers."""
    return df.select(*[parse_as(F.col(name), dtype).alias(name) for name, dtype in fields])


def csv_reader(spark: SparkSession, fields: list[tuple[str, T.DataType]]):
    """A CSV reader with a header line and a fixed, all-text schema."""
    reader = spark.read.schema(text_schema(fields)).option("header", "true").option("enforceSchema", "true")
    for key, value in CSV_TEXT_OPTIONS.items():
        reader = reader.option(key, value)
    return reader


def read_trip_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed trips from headered trip CSV files (a file, folder or glob)."""
    return typed(csv_reader(spark, TRIP_FIELDS).csv(path), TRIP_FIELDS)


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed zones from the headered zone lookup CSV file."""
    return typed(csv_reader(spark, ZONE_FIELDS).csv(path), ZONE_FIELDS)


def in_one_part(df: DataFrame) -> DataFrame:
    """The rows of ``df``, worked out in parallel and then merged in their order.

    ``coalesce(1)`` would run the last aggregation and sort in the one task too.
    """
    place = "_place"
    rows = df.withColumn(place, F.monotonically_increasing_id())
    return rows.repartition(1).sortWithinPartitions(place).drop(place)


def write_report(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> None:
    """Write a report as headered CSV parts.

    An existing folder is an error unless ``mode`` says otherwise. With
    ``single_file`` the finished rows are merged into one part (for reports
    bounded by a fixed key space). A sorted report keeps its order either way,
    since parts are numbered in sort order.
    """
    out = in_one_part(df) if single_file else df
    (
        out.write.mode(mode)
        .option("header", "true")
        .option("timestampNTZFormat", TIMESTAMP_TEXT_FORMAT)
        .csv(path)
    )


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by :func:`write_report` back with its schema."""
    return (
        spark.read.schema(schema).option("header", "true")
        .option("timestampNTZFormat", TIMESTAMP_TEXT_FORMAT).csv(path)
    )


RUN_LOG_SCHEMA = T.StructType([
    T.StructField("report", T.StringType(), False),
    T.StructField("elapsed_ns", T.LongType(), False),
])


def run_log_lines(log: DataFrame) -> DataFrame:
    """Run-log rows as text lines ``(report,elapsed_ns)``."""
    return log.select(F.format_string("(%s,%d)", F.col("report"), F.col("elapsed_ns")).alias("value"))


def write_run_log(log: DataFrame, path: str, mode: str = "append") -> None:
    """Append run-log lines to a text folder, one part per run."""
    run_log_lines(log).coalesce(1).write.mode(mode).text(path)
