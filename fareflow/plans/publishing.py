"""Trip counts that can be published without giving single riders away."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.functions.calendar import hour_start, pickup_date
from fareflow.operators.prepare import over_prepared_sql
from fareflow.schema import TRIP_COLUMNS
from fareflow.session import checkpoint_root

# No trip is published in a smaller group.
SMALLEST_GROUP = 10

_IDS = ["pu_location_id", "do_location_id"]
_BOROUGHS = ["pu_borough", "do_borough"]


def publishable_trip_counts(t: DataFrame, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """Trips per route and time, as detailed as groups of ``smallest`` trips allow.

    Trips are grouped by both zones and hour (level 1), both zones and date
    (2), both boroughs and date (3), and both boroughs and month (4). Groups
    that are large enough are released; only the trips of the others go on to
    the next level, and those left after the last are withheld. Exact copies of
    a trip count once.

    The trips are read and counted once; each level then adds up the counts
    that the level before left over.
    """
    levels: list[tuple[Column, list[str]]] = [
        (hour_start(pickup_date(), F.hour("pickup_ts")), _IDS + _BOROUGHS),
        (hour_start(F.to_date("period_start"), F.lit(0)), _IDS + _BOROUGHS),
        (F.col("period_start"), _BOROUGHS),
        (hour_start(F.trunc("period_start", "month"), F.lit(0)), _BOROUGHS),
    ]
    checkpoint_root(t.sparkSession)
    left = t.select(*TRIP_COLUMNS, *_BOROUGHS).distinct().withColumn("trip_count", F.lit(1).cast("long"))
    released = []
    for level, (period, places) in enumerate(levels, 1):
        groups = left.groupBy(period.alias("period_start"), *places).agg(F.sum("trip_count").alias("trip_count"))
        if level == 1:
            groups = groups.checkpoint()
        ids = [c if c in places else F.lit(None).cast("int").alias(c) for c in _IDS]
        released.append(groups.where(F.col("trip_count") >= smallest).select(
            F.lit(level).alias("level"), "period_start", *ids, *_BOROUGHS, "trip_count"))
        left = groups.where(F.col("trip_count") < smallest)
    return reduce(DataFrame.unionAll, released)


PUBLISHABLE_TRIP_COUNTS_SQL = over_prepared_sql(f"""
, trips AS (SELECT DISTINCT * FROM prepared),
one AS (
  SELECT *, date_trunc('hour', pickup_ts) AS hour, date_trunc('day', pickup_ts) AS day, date_trunc('month', pickup_ts) AS month,
         count(*) OVER (PARTITION BY pu_location_id, do_location_id, date_trunc('hour', pickup_ts)) AS n1 FROM trips),
two AS (SELECT *, count(*) OVER (PARTITION BY pu_location_id, do_location_id, day) AS n2 FROM one WHERE n1 < {SMALLEST_GROUP}),
three AS (SELECT *, count(*) OVER (PARTITION BY pu_borough, do_borough, day) AS n3 FROM two WHERE n2 < {SMALLEST_GROUP})
SELECT 1 AS level, CAST(hour AS TIMESTAMP) AS period_start, pu_location_id, do_location_id, pu_borough, do_borough, count(*) AS trip_count
FROM one GROUP BY ALL HAVING count(*) >= {SMALLEST_GROUP}
UNION ALL
SELECT 2, CAST(day AS TIMESTAMP), pu_location_id, do_location_id, pu_borough, do_borough, count(*)
FROM two GROUP BY ALL HAVING count(*) >= {SMALLEST_GROUP}
UNION ALL
SELECT 3, CAST(day AS TIMESTAMP), NULL, NULL, pu_borough, do_borough, count(*) FROM three GROUP BY ALL HAVING count(*) >= {SMALLEST_GROUP}
UNION ALL
SELECT 4, CAST(month AS TIMESTAMP), NULL, NULL, pu_borough, do_borough, count(*) FROM three WHERE n3 < {SMALLEST_GROUP}
GROUP BY ALL HAVING count(*) >= {SMALLEST_GROUP}
""")
