"""Reusable aggregation operators over the enriched trip table.

Every operator is a grouped aggregate that Spark plans as a partial
(map-side) aggregate followed by a final one after the shuffle, so the
shuffle carries one row per group and partition, not one per trip. Hot
keys (a pickup zone with a large share of all trips) are absorbed by the
partial aggregate and never reach one task as raw rows.

Counting follows SQL: ``count(column)`` counts non-NULL values, so a NULL
key forms its own group whose count of that key is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.schema import check_side


def _cols(names: Sequence[str] | str) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def overall_mean(t: DataFrame, value: Column | str, alias: str) -> DataFrame:
    """One row: the mean of a column or expression, ignoring NULLs."""
    return t.agg(F.avg(value).alias(alias))


def value_range(t: DataFrame, value: str, max_alias: str, min_alias: str) -> DataFrame:
    """One row: the largest and smallest non-NULL value."""
    return t.agg(F.max(value).alias(max_alias), F.min(value).alias(min_alias))


def count_by(t: DataFrame, keys: Sequence[str] | str, counted: str, alias: str = "trip_count") -> DataFrame:
    """Non-NULL values of ``counted`` per group of ``keys``."""
    return t.groupBy(*_cols(keys)).agg(F.count(counted).alias(alias))


def mean_by(t: DataFrame, keys: Sequence[str] | str, value: Column | str, alias: str) -> DataFrame:
    """Mean of ``value`` per group of ``keys``, ignoring NULL values."""
    return t.groupBy(*_cols(keys)).agg(F.avg(value).alias(alias))


def distinct_rows(t: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The distinct combinations of ``cols`` (NULLs equal to each other)."""
    return t.select(*cols).distinct()


def mean_of_distinct(t: DataFrame, keys: Sequence[str] | str, within: Sequence[str] | str,
                     value: str, alias: str) -> DataFrame:
    """Deduplicate on keys, ``within`` and the value, then average the value
    per key: each distinct value counts once per ``within`` cell."""
    keys, within = _cols(keys), _cols(within)
    return distinct_rows(t, keys + within + [value]).groupBy(*keys).agg(F.avg(value).alias(alias))


def mean_of_counts(t: DataFrame, keys: Sequence[str] | str, within: Sequence[str] | str,
                   counted: Column | str | None, alias: str = "avg_trips") -> DataFrame:
    """Count per (keys, ``within``) cell, then average the counts of the
    cells present per key; absent cells are not zero-filled.

    ``counted=None`` counts every row.
    """
    keys, within = _cols(keys), _cols(within)
    n = F.count(F.lit(1)) if counted is None else F.count(counted)
    cells = t.groupBy(*keys, *within).agg(n.alias("_cell_count"))
    return cells.groupBy(*keys).agg(F.avg("_cell_count").alias(alias))


def share_of_total(t: DataFrame, key: str, counted: str | None = None,
                   count_alias: str = "trip_count", pct_alias: str = "pct") -> DataFrame:
    """Count per key and its percentage of all counted rows.

    The total comes from the grouped rows themselves (one scan of the
    trips, no scalar subquery); the unpartitioned window sees one row per
    distinct key only.
    """
    counted = counted or key
    counts = t.groupBy(key).agg(F.count(counted).alias(count_alias))
    total = F.sum(count_alias).over(Window.partitionBy())
    return counts.withColumn(pct_alias, F.try_divide(F.col(count_alias) * F.lit(100.0), total))


def zone_ranking(t: DataFrame, side: str, where: Column | None = None, by: Sequence[str] = (),
                 limit: int | None = None) -> DataFrame:
    """Trips per zone of one side (plus ``by`` columns), busiest first.

    Returns ``borough, zone, zone_count, location_id, trip_count, *by``.
    Groups are (borough, zone, id, *by), so two ids sharing a zone name
    stay apart. ``zone_count`` counts non-NULL zone names and
    ``trip_count`` non-NULL ids: an unmatched id has zone_count 0. Ties are
    broken on location id, then ``by``, NULLs last. ``limit`` keeps the
    first rows of that order (planned as a bounded top-k).
    """
    check_side(side)
    b, z, i = f"{side}_borough", f"{side}_zone", f"{side}_location_id"
    by = list(by)
    src = t if where is None else t.where(where)
    ranked = (
        src.groupBy(b, z, i, *by)
        .agg(F.count(z).alias("zone_count"), F.count(i).alias("trip_count"))
        .select(
            F.col(b).alias("borough"), F.col(z).alias("zone"), "zone_count",
            F.col(i).alias("location_id"), "trip_count", *by,
        )
    )
    order = [F.col("trip_count").desc(), F.col("location_id").asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in by]
    order += [F.col("borough").asc_nulls_last(), F.col("zone").asc_nulls_last()]
    ranked = ranked.orderBy(*order)
    return ranked.limit(limit) if limit is not None else ranked


def top_per_group(counts: DataFrame, keys: Sequence[str] | str, by: str, item: str, k: int = 1) -> DataFrame:
    """Keep the ``k`` rows with the highest ``by`` per group of ``keys``;
    ties go to the lowest ``item``, NULL items last.

    The window partitions by the group keys, so each task ranks whole
    groups of already-aggregated rows.
    """
    keys = _cols(keys)
    w = Window.partitionBy(*keys).orderBy(F.col(by).desc(), F.col(item).asc_nulls_last())
    return counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def desc_then_keys(measure: str, keys: Sequence[str]) -> list[Column]:
    """Sort order: measure descending (NULLs last), then keys ascending
    with NULLs last, so equal measures have a fixed order."""
    return [F.col(measure).desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]
