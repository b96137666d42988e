"""Hourly pickups per borough with a one-hour watermark and a late-row table.

Spark's built-in watermark drops rows behind it without a trace. This job
keeps them: it applies the same rule Spark uses (the watermark of a
micro-batch is the largest pickup time seen in earlier batches minus the
delay) inside ``foreachBatch`` and routes each trip either to the window
counts or, when its window has closed, to a late-row table. A trip behind
the watermark whose window is still open counts.

Tables under the job's folder, each partitioned by batch id so that a
replayed batch overwrites only its own partition (exactly-once results
without a transactional table format):

* ``batch_max``: largest pickup time of each batch (the watermark state);
* ``pending``: per-batch partial counts of on-time trips per window;
* ``closed``: final counts of each window, written once, in the batch whose
  watermark passes the window's end;
* ``late``: the prepared trips that arrived after their window had closed.

A window closes when the watermark reaches its end, and its trips are late
from then on, so closed counts never change. Pending counts are also kept
by the date of their window: a batch reads only the dates of open windows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fareflow.functions.calendar import ntz_literal
from fareflow.operators.prepare import lookup_fits_broadcast, prepare_trips
from fareflow.schema import ENRICHED_SCHEMA
from fareflow.sources.files import path_exists
from fareflow.streaming.windows import BATCH_COLUMN, hourly_borough_pickups

DEFAULT_DELAY = dt.timedelta(hours=1)


def _write_batch(df: DataFrame, path: str, batch_id: int, *by: str) -> None:
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN, *by).parquet(path)
    )


def late_trip_router(job_dir: str, delay: dt.timedelta = DEFAULT_DELAY) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of the job: route, count and close."""
    state, pending, closed, late = (f"{job_dir}/{n}" for n in ("batch_max", "pending", "closed", "late"))

    def route(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev_max = None
        if path_exists(spark, state):
            prev_max = (
                spark.read.parquet(state).where(F.col(BATCH_COLUMN) < batch_id).agg(F.max("max_pickup_ts")).first()[0]
            )
        watermark = prev_max - delay if prev_max is not None else None
        # A small table, from one pass over the trips. It also tells whether any trip is late.
        counts = hourly_borough_pickups(batch, latest=F.max("pickup_ts")).persist()
        try:
            is_closed = F.lit(False) if watermark is None else F.col("window_end") <= ntz_literal(watermark)
            on_time = counts.where(~is_closed).drop("latest").withColumn("window_date", F.to_date("window_end"))
            # By date, as else every task writes a file for each date.
            _write_batch(on_time.repartition("window_date"), pending, batch_id, "window_date")
            batch_max, any_late = counts.agg(F.max("latest"), F.max(is_closed)).first()
        finally:
            counts.unpersist()
        if any_late:
            # Windows are clock hours: all before the watermark's own hour are closed.
            hour = watermark.replace(minute=0, second=0, microsecond=0)
            _write_batch(batch.where(F.col("pickup_ts") < ntz_literal(hour)), late, batch_id)
        _write_batch(spark.createDataFrame([(batch_max,)], "max_pickup_ts timestamp_ntz").coalesce(1), state, batch_id)
        seen = [d for d in (prev_max, batch_max) if d is not None]
        if not seen:
            return
        new_max = max(seen)
        new_watermark = new_max - delay
        closing = F.col("window_end") <= ntz_literal(new_watermark)
        if watermark is not None:
            closing = closing & (F.col("window_end") > ntz_literal(watermark)) & (F.col("window_date") >= F.lit(watermark.date()))
        finished = (
            spark.read.parquet(pending).where((F.col(BATCH_COLUMN) <= batch_id) & closing)
            .groupBy("window_start", "window_end", "pu_borough").agg(F.sum("trip_count").alias("trip_count"))
        )
        _write_batch(finished, closed, batch_id)

    return route


def start_late_trip_counts(trips: DataFrame, zones: DataFrame, job_dir: str, checkpoint_dir: str,
                           delay: dt.timedelta = DEFAULT_DELAY, available_now: bool = False,
                           processing_time: str = "1 minute") -> StreamingQuery:
    """Start the job over a stream of raw trips (prepared as in batch).

    Each micro-batch is prepared inside the router: a batch that arrives
    prepared has all its columns worked out even if only two are counted.
    """
    route, broadcast = late_trip_router(job_dir, delay), lookup_fits_broadcast(zones)
    writer = (
        trips.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: route(prepare_trips(batch, zones, broadcast=broadcast), batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def closed_windows(spark: SparkSession, job_dir: str) -> DataFrame:
    """Final counts of the windows closed so far."""
    schema = "window_start timestamp_ntz, window_end timestamp_ntz, pu_borough string, trip_count bigint"
    if not path_exists(spark, f"{job_dir}/closed"):
        return spark.createDataFrame([], schema)
    out = spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(f"{job_dir}/closed").drop(BATCH_COLUMN)
    return out.orderBy("window_start", F.col("pu_borough").asc_nulls_last())


def late_trips(spark: SparkSession, job_dir: str) -> DataFrame:
    """Prepared trips that arrived after their window had closed, with their batch."""
    schema = T.StructType(ENRICHED_SCHEMA.fields + [T.StructField(BATCH_COLUMN, T.LongType(), True)])
    if not path_exists(spark, f"{job_dir}/late"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{job_dir}/late")
