"""Every report against its DuckDB reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from row_checks import assert_same_rows, duck_views
from fareflow.operators.prepare import PREPARED_TRIPS_SQL, prepare_trips
from fareflow.plans import reports
from fareflow.schema import ENRICHED_COLUMNS, ENRICHED_SCHEMA
from fareflow.sources.tables import load_trips, load_zones


@pytest.fixture(scope="module")
def enriched(spark, sf001):
    t = prepare_trips(load_trips(spark, sf001), load_zones(spark, sf001)).cache()
    yield t
    t.unpersist()


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_views(sf001)


def test_prepared_schema_and_rows(enriched, duck):
    assert enriched.columns == ENRICHED_COLUMNS
    assert [f.dataType for f in enriched.schema] == [f.dataType for f in ENRICHED_SCHEMA]
    assert_same_rows(enriched.collect(), duck.execute(PREPARED_TRIPS_SQL).fetchall())


@pytest.mark.parametrize("name", list(reports.REPORTS))
def test_report_matches_reference_sql(name, enriched, duck):
    df = reports.REPORTS[name](enriched)
    expected = duck.execute(reports.REPORT_SQL[name])
    assert df.columns == [d[0] for d in expected.description]
    assert_same_rows(df.collect(), expected.fetchall())


@pytest.mark.parametrize("name", [n for n, sql in reports.REPORT_SQL.items() if "ORDER BY trip_count DESC, location_id" in sql])
def test_rankings_are_sorted(name, enriched):
    rows = reports.REPORTS[name](enriched).collect()
    counts = [r["trip_count"] for r in rows]
    assert counts == sorted(counts, reverse=True)
    for a, b in zip(rows, rows[1:]):
        if a["trip_count"] == b["trip_count"] and a["location_id"] is not None and b["location_id"] is not None:
            assert a["location_id"] <= b["location_id"]


def test_reports_do_not_depend_on_session_settings(spark, sf001, duck):
    """Under a session in a daylight-saving time zone with ANSI mode off,
    every report still matches its reference SQL (the data holds trips
    inside the spring-forward gap)."""
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    old_ansi = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        t = prepare_trips(load_trips(spark, sf001), load_zones(spark, sf001)).cache()
        assert_same_rows(t.collect(), duck.execute(PREPARED_TRIPS_SQL).fetchall())
        for name, report in reports.REPORTS.items():
            assert_same_rows(report(t).collect(), duck.execute(reports.REPORT_SQL[name]).fetchall())
        t.unpersist()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
        spark.conf.set("spark.sql.ansi.enabled", old_ansi)
