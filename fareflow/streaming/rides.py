"""Whole rides from the start and end messages of taxi meters, as they arrive.

A meter sends one message when a ride starts and another when it ends. Either
may come first, come days late, be repeated or be lost. The stream keeps the
first start and the first end of each ride as its state and, after every
micro-batch, writes the rides that changed to a changelog table. A ride is
joined when both its messages are there and arrived within a day of each
other; all other first messages are unmatched.

What counts as first is decided by the message number, not by arrival. So the
result does not depend on how the stream was cut into batches, and a replayed
batch replaces only its own part of the changelog. The state is in the query's
checkpoint and survives a restart: one small row per ride.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareflow.functions.calendar import duration_seconds
from fareflow.streaming.ingest import MAX_FILE_AGE
from fareflow.streaming.windows import changelog_writer, latest_rows

MESSAGE_FIELDS = {
    "message_id": "bigint", "received_ts": "timestamp_ntz", "taxi_id": "bigint", "ride_id": "bigint", "kind": "string",
    "event_ts": "timestamp_ntz", "location_id": "int", "passenger_count": "int", "trip_distance": "double",
    "payment_type": "int", "total_amount": "double",
}
# Messages that arrive further apart do not belong together.
LONGEST_WAIT = 86400


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of meter messages from Parquet files arriving under ``path``."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in MESSAGE_FIELDS.items())
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def first_messages(messages: DataFrame) -> DataFrame:
    """``(ride_id, start, end)``: the messages with the lowest number of each
    kind, whole; NULL if none has come. Other kinds are ignored."""
    message = F.struct(*MESSAGE_FIELDS)

    def first(kind: str) -> Column:
        return F.min(F.when(F.col("kind") == kind, message)).alias(kind)

    return messages.where(F.col("kind").isin("start", "end") & F.col("ride_id").isNotNull()).groupBy("ride_id").agg(first("start"), first("end"))


def _belong_together(longest_wait: int) -> Column:
    wait = F.abs(duration_seconds("start.received_ts", "end.received_ts"))
    return F.coalesce(wait <= longest_wait, F.lit(False))


def whole_rides(firsts: DataFrame, longest_wait: int = LONGEST_WAIT) -> DataFrame:
    """One row per ride whose start and end belong together."""
    return firsts.where(_belong_together(longest_wait)).select(
        "ride_id", "start.taxi_id", F.col("start.event_ts").alias("pickup_ts"), F.col("end.event_ts").alias("dropoff_ts"),
        F.col("start.location_id").alias("pu_location_id"), F.col("end.location_id").alias("do_location_id"),
        "start.passenger_count", "end.trip_distance", "end.payment_type", "end.total_amount")


def unmatched_messages(firsts: DataFrame, longest_wait: int = LONGEST_WAIT) -> DataFrame:
    """The first starts and ends that are in no whole ride, as they were sent."""
    alone = firsts.where(~_belong_together(longest_wait))
    return alone.select(F.explode(F.array_compact(F.array("start", "end"))).alias("m")).select("m.*")


def start_ride_matching(messages: DataFrame, table_path: str, checkpoint_dir: str, available_now: bool = False,
                        processing_time: str = "1 minute") -> StreamingQuery:
    """Start following a stream of meter messages; see :func:`current_messages`."""
    writer = (
        first_messages(messages).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(changelog_writer(table_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def current_messages(spark: SparkSession, table_path: str) -> DataFrame:
    """The first messages of every ride so far, for :func:`whole_rides` and
    :func:`unmatched_messages`."""
    return latest_rows(spark, table_path, ["ride_id"])


# Reference SQL of the joined rides, over a view ``meter_messages``.
WHOLE_RIDES_SQL = f"""
WITH firsts AS (
  SELECT * FROM meter_messages WHERE kind IN ('start', 'end')
  QUALIFY row_number() OVER (PARTITION BY ride_id, kind ORDER BY message_id) = 1)
SELECT s.ride_id, s.taxi_id, s.event_ts AS pickup_ts, e.event_ts AS dropoff_ts, s.location_id AS pu_location_id,
       e.location_id AS do_location_id, s.passenger_count, e.trip_distance, e.payment_type, e.total_amount
FROM firsts s JOIN firsts e ON s.ride_id = e.ride_id AND s.kind = 'start' AND e.kind = 'end'
WHERE abs(date_diff('second', s.received_ts, e.received_ts)) <= {LONGEST_WAIT}
"""
