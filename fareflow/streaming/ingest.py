"""Continuous ingest of trip CSV files into the enriched trip table.

New trip files dropped into a landing folder are picked up by Spark's file
stream source, parsed with the fixed 17-column trip schema (bad cells
become NULL, never an error), prepared exactly like a batch load and
appended to the enriched Parquet table. The checkpoint records which files
were processed and the file sink commits each micro-batch atomically
through its metadata log, so a stopped and restarted job neither loses nor
repeats a file. Readers of the table see only committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fareflow.operators.prepare import prepare_trips
from fareflow.schema import TRIP_FIELDS
from fareflow.sources.csv_lines import CSV_TEXT_OPTIONS
from fareflow.sources.enriched import PARTITION_COLUMN, read_enriched
from fareflow.sources.files import text_schema, typed


# Longer than any file can be old: archives and copies may carry the
# modification time 0, and no file may be skipped for its age.
MAX_FILE_AGE = "3650000d"


def trip_csv_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of typed trips from headered trip CSV files arriving under
    ``landing_dir`` (searched recursively)."""
    reader = (
        spark.readStream.schema(text_schema(TRIP_FIELDS))
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("recursiveFileLookup", "true")
        # Back-filled files often keep old modification times; the default
        # age limit (7 days behind the newest file) would skip them.
        .option("maxFileAge", MAX_FILE_AGE)
    )
    for key, value in CSV_TEXT_OPTIONS.items():
        reader = reader.option(key, value)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return typed(reader.csv(landing_dir), TRIP_FIELDS)


def start_trip_ingest(spark: SparkSession, landing_dir: str, zones: DataFrame, table_dir: str,
                      checkpoint_dir: str, available_now: bool = False,
                      processing_time: str = "1 minute", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start appending prepared trips from new landing files to the
    enriched table at ``table_dir`` (partitioned by pickup month).

    ``available_now`` processes the files present at start and stops, for
    scheduled runs; otherwise the job polls every ``processing_time``.
    """
    trips = trip_csv_stream(spark, landing_dir, max_files_per_trigger)
    writer = (
        prepare_trips(trips, zones).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy(PARTITION_COLUMN)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start(table_dir)


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The enriched table written by the ingest job (committed batches only)."""
    return read_enriched(spark, table_dir)
