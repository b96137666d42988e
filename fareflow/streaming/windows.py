"""Streaming counts over prepared trips: hourly pickups per borough in
event-time windows, and a running pickup-zone ranking.

Both are stateful streaming aggregations whose state lives in the query's
checkpoint, so a restart resumes the counts where they stood. Each
micro-batch emits the groups it changed (update mode); ``foreachBatch``
writes them to a changelog table partitioned by batch id. Rewriting a
batch id replaces only that batch's partition, so a batch replayed after
a failure leaves the table as if it ran once, and the current result is
the latest row of each key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareflow.operators.prepare import over_prepared_sql, prepare_trips
from fareflow.schema import TRIP_SCHEMA
from fareflow.streaming.ingest import MAX_FILE_AGE

BATCH_COLUMN = "batch_id"
WINDOW_KEYS = ["window_start", "pu_borough"]
RANKING_KEYS = ["borough", "zone", "location_id"]


def trip_table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of typed trips from Parquet files arriving under ``path``."""
    reader = (
        spark.readStream.schema(TRIP_SCHEMA).option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def hourly_borough_pickups(prepared: DataFrame, window: str = "1 hour", **more: Column) -> DataFrame:
    """Pickups per borough in tumbling event-time windows of pickup time, and
    ``more`` aggregates of the same trips by name.

    No watermark: a trip arriving late still counts in its own window."""
    return (
        prepared.groupBy(F.window("pickup_ts", window).alias("w"), "pu_borough")
        .agg(F.count(F.lit(1)).alias("trip_count"), *[c.alias(name) for name, c in more.items()])
        .select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            "pu_borough", "trip_count", *more,
        )
    )


def running_zone_ranking(prepared: DataFrame) -> DataFrame:
    """Trips per pickup zone so far, counted like the batch zone ranking."""
    return (
        prepared.groupBy("pu_borough", "pu_zone", "pu_location_id")
        .agg(F.count("pu_zone").alias("zone_count"), F.count("pu_location_id").alias("trip_count"))
        .select(
            F.col("pu_borough").alias("borough"), F.col("pu_zone").alias("zone"), "zone_count",
            F.col("pu_location_id").alias("location_id"), "trip_count",
        )
    )


def changelog_writer(table_path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's changed rows to
    a changelog table, one partition per batch id (replays overwrite
    their own partition only)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(table_path)
        )

    return write


def latest_rows(spark: SparkSession, table_path: str, keys: Sequence[str]) -> DataFrame:
    """The current result of a changelog table: the latest row per key."""
    log = spark.read.parquet(table_path)
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    return log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", BATCH_COLUMN)


def _start(result: DataFrame, table_path: str, checkpoint_dir: str, available_now: bool,
           processing_time: str) -> StreamingQuery:
    writer = (
        result.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(changelog_writer(table_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_hourly_borough_pickups(trips: DataFrame, zones: DataFrame, table_path: str, checkpoint_dir: str,
                                 available_now: bool = False, processing_time: str = "1 minute") -> StreamingQuery:
    """Start the hourly pickups-per-borough stream over a trip stream."""
    result = hourly_borough_pickups(prepare_trips(trips, zones))
    return _start(result, table_path, checkpoint_dir, available_now, processing_time)


def start_zone_ranking(trips: DataFrame, zones: DataFrame, table_path: str, checkpoint_dir: str,
                       available_now: bool = False, processing_time: str = "1 minute") -> StreamingQuery:
    """Start the running pickup-zone ranking over a trip stream."""
    result = running_zone_ranking(prepare_trips(trips, zones))
    return _start(result, table_path, checkpoint_dir, available_now, processing_time)


def current_hourly_borough_pickups(spark: SparkSession, table_path: str) -> DataFrame:
    """Current window counts, in window and borough order."""
    return latest_rows(spark, table_path, WINDOW_KEYS).orderBy("window_start", F.col("pu_borough").asc_nulls_last())


def current_zone_ranking(spark: SparkSession, table_path: str) -> DataFrame:
    """Current zone ranking, busiest first."""
    return latest_rows(spark, table_path, RANKING_KEYS).orderBy(
        F.col("trip_count").desc(), F.col("location_id").asc_nulls_last(),
        F.col("borough").asc_nulls_last(), F.col("zone").asc_nulls_last(),
    )


# Reference SQL of the final hourly counts, over views ``trip_records``
# and ``taxi_zones``.
HOURLY_BOROUGH_PICKUPS_SQL = over_prepared_sql("""
SELECT date_trunc('hour', pickup_ts) AS window_start,
       date_trunc('hour', pickup_ts) + INTERVAL 1 HOUR AS window_end,
       pu_borough, count(*) AS trip_count
FROM prepared GROUP BY 1, 2, 3
""")
