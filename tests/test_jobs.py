"""Batch jobs: report runs, resumption, run-log summaries, monthly loads."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from row_checks import assert_same_rows, duck_views
from fareflow.operators.prepare import prepare_trips
from fareflow.plans import catalog, jobs, reports
from fareflow.sources.enriched import OPEN_FILES_SETTING, read_enriched, write_enriched
from fareflow.sources.files import read_report
from fareflow.sources.tables import load_trips, load_zones


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    return load_trips(spark, sf0001), load_zones(spark, sf0001)


def _log_lines(path):
    lines = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name)) as fh:
                lines += [ln.strip() for ln in fh if ln.strip()]
    return lines


def test_run_reports_writes_each_report(spark, inputs, workdir, sf0001):
    names = ["avg_distance", "pickup_zones", "payments_by_borough", "distinct_distances", "vendor_share"]
    log = jobs.run_reports(spark, *inputs, workdir, names)
    rows = log.collect()
    assert [r["report"] for r in rows] == names
    assert all(r["elapsed_ns"] > 0 for r in rows)
    duck = duck_views(sf0001)
    t = prepare_trips(*inputs)
    for name in names:
        folder = f"{workdir}/{name}"
        assert os.path.exists(f"{folder}/_SUCCESS")
        parts = [p for p in os.listdir(folder) if p.startswith("part-")]
        if name in reports.SMALL_REPORTS:
            assert len(parts) == 1
        schema = reports.REPORTS[name](t).schema
        back = read_report(spark, folder, schema)
        assert_same_rows(back.collect(), duck.execute(reports.REPORT_SQL[name]).fetchall())
        with open(os.path.join(folder, sorted(parts)[0])) as fh:
            assert fh.readline().strip().split(",") == schema.names
    assert sorted(ln.split(",")[0][1:] for ln in _log_lines(f"{workdir}/{jobs.RUN_LOG_FOLDER}")) == sorted(names)


def test_run_reports_errors(spark, inputs, workdir):
    with pytest.raises(ValueError, match="unknown report"):
        jobs.run_reports(spark, *inputs, workdir, ["avg_distance", "no_such_report"])
    assert os.listdir(workdir) == []
    jobs.run_reports(spark, *inputs, workdir, ["avg_tip"])
    with pytest.raises(FileExistsError):
        jobs.run_reports(spark, *inputs, workdir, ["avg_tip"])
    log = jobs.run_reports(spark, *inputs, workdir, ["avg_tip"], mode="overwrite")
    assert log.count() == 1


def test_sorted_report_keeps_order_in_files(spark, inputs, workdir):
    jobs.run_reports(spark, *inputs, workdir, ["pickup_zones"])
    folder = f"{workdir}/pickup_zones"
    rows = []
    for name in sorted(p for p in os.listdir(folder) if p.startswith("part-")):
        with open(os.path.join(folder, name)) as fh:
            rows += [ln.rstrip("\n").split(",") for ln in fh][1:]
    counts = [int(r[-1]) for r in rows if r and r[-1].isdigit()]
    assert counts == sorted(counts, reverse=True)


def test_resume_skips_completed_and_replaces_partial(spark, inputs, workdir):
    names = ["avg_tip", "trips_by_hour", "pickup_zones", "payment_counts"]
    jobs.run_reports(spark, *inputs, workdir, names[:2])
    before = {n: sorted(os.listdir(f"{workdir}/{n}")) for n in names[:2]}
    t = prepare_trips(*inputs)
    (reports.REPORTS["pickup_zones"](t).limit(2).write.option("header", "true")
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").csv(f"{workdir}/pickup_zones"))
    assert not jobs.report_committed(spark, workdir, "pickup_zones")
    staged_before = sorted(os.listdir(f"{workdir}/{jobs.STAGED_FOLDER}"))
    log = jobs.resume_reports(spark, *inputs, workdir, names)
    assert [r["report"] for r in log.collect()] == ["pickup_zones", "payment_counts"]
    # The committed staging of the interrupted run is reused, not rewritten.
    assert sorted(os.listdir(f"{workdir}/{jobs.STAGED_FOLDER}")) == staged_before
    assert {n: sorted(os.listdir(f"{workdir}/{n}")) for n in names[:2]} == before
    back = read_report(spark, f"{workdir}/pickup_zones", reports.REPORTS["pickup_zones"](t).schema)
    assert_same_rows(back.collect(), reports.pickup_zones(t).collect())
    logged = [ln.split(",")[0][1:] for ln in _log_lines(f"{workdir}/{jobs.RUN_LOG_FOLDER}")]
    assert sorted(logged) == sorted(names)
    assert jobs.resume_reports(spark, *inputs, workdir, names).count() == 0


def test_summarize_runs(spark):
    # Made-up timing lines, including bad ones.
    rows = [
        ("runs/a/part-00000", 1, "(avg_tip,4.27703444605E11)"),
        ("runs/a/part-00000", 2, " ( pickup_zones , 1000000000 ) "),
        ("runs/a/part-00001", 1, "(avg_tip,2.5e9)"),
        ("runs/a/part-00001", 2, ""),
        ("runs/a/part-00001", 3, "(trips_by_h"),
        ("runs/b/part-00000", 1, "(avg_tip,"),
        ("runs/c/part-00000", 1, "(x,3.0)"),
    ]
    df = spark.createDataFrame(rows, "path string, line_no long, line string")
    got = {r["run"]: r for r in jobs.summarize_runs(df).collect()}
    assert set(got) == {"runs/a", "runs/b", "runs/c"}
    a = got["runs/a"]
    assert a["report_count"] == 3 and a["bad_lines"] == 2
    assert a["total_seconds"] == pytest.approx(427.703444605 + 1 + 2.5)
    assert a["min_seconds"] == pytest.approx(1.0) and a["max_seconds"] == pytest.approx(427.703444605)
    b = got["runs/b"]
    assert b["report_count"] == 0 and b["bad_lines"] == 1 and b["total_seconds"] is None and b["avg_seconds"] is None
    assert got["runs/c"]["avg_seconds"] == pytest.approx(3e-9)
    con = duck_views("", tables=())
    con.register("run_logs", df.toPandas())
    assert_same_rows(jobs.summarize_runs(df).collect(), con.execute(jobs.SUMMARIZE_RUNS_SQL).fetchall())


def test_summarize_runs_matches_sql_on_saved_logs(spark, sf001):
    from fareflow.plans import catalog

    duck = duck_views(sf001, tables=("run_logs",))
    assert_same_rows(catalog.summarize_runs(spark, sf001).collect(), duck.execute(jobs.SUMMARIZE_RUNS_SQL).fetchall())


def test_append_month_replaces_only_that_month(spark, inputs, workdir):
    trips, zones = inputs
    t = prepare_trips(trips, zones)
    path = f"{workdir}/enriched"
    write_enriched(t.where("pu_month <> 3"), path)
    stale = t.where("pu_month = 4").limit(5).withColumn("pu_month", F.lit(3))
    write_enriched(stale, path, mode="append")
    other_before = read_enriched(spark, path).where("pu_month <> 3").collect()
    once = jobs.append_month(spark, path, trips, zones, 3).collect()
    twice = jobs.append_month(spark, path, trips, zones, 3)
    assert_same_rows(twice.collect(), once)
    assert_same_rows(twice.collect(), t.collect())
    assert_same_rows(twice.where("pu_month <> 3").collect(), other_before)


def test_command_line_run_and_summary(spark, sf0001, workdir, capsys):
    out = f"{workdir}/out"
    code = jobs.main(["run", "--trips", f"{sf0001}/trip_records.parquet", "--zones", f"{sf0001}/taxi_zones.parquet",
                      "--out", out, "--reports", "avg_tip,payment_counts"])
    assert code == 0
    assert sorted(n for n in os.listdir(out) if not n.startswith((".", "_"))) == ["avg_tip", "payment_counts", "run_log"]
    assert jobs.main(["resume", "--trips", f"{sf0001}/trip_records.parquet", "--zones", f"{sf0001}/taxi_zones.parquet",
                      "--out", out, "--reports", "avg_tip,payment_counts,trips_by_hour"]) == 0
    assert os.path.exists(f"{out}/trips_by_hour/_SUCCESS")
    with pytest.raises(ValueError):
        jobs.main(["run", "--trips", "x", "--zones", "y", "--out", f"{workdir}/other", "--reports", "nope"])
    capsys.readouterr()
    assert jobs.main(["summarize", "--logs", f"{out}/run_log"]) == 0
    assert "report_count" in capsys.readouterr().out


def test_ad_hoc_sql_over_registered_views(spark, inputs):
    from fareflow.sources.tables import register_views

    trips, zones = inputs
    t = prepare_trips(trips, zones)
    register_views(spark, trips=trips, zones=zones, data=t)
    n = spark.sql("SELECT count(*) FROM data WHERE pu_borough IS NOT NULL").first()[0]
    assert n == t.where("pu_borough IS NOT NULL").count()
    assert spark.sql("SELECT count(*) FROM zones").first()[0] == zones.count()


def test_command_line_reads_csv_files(spark, sf001, workdir):
    from fareflow.sources.csv_lines import parse_trip_lines, parse_zone_lines
    from fareflow.sources.tables import read_lines_table

    lines = read_lines_table(spark, f"{sf001}/raw_csv_lines.parquet")
    key = F.regexp_replace("path", "[^A-Za-z0-9]", "_").alias("source_file")
    (lines.where(F.col("path").startswith("trips/")).select(key, "line_no", "line").repartition("source_file")
     .sortWithinPartitions("source_file", "line_no").drop("line_no")
     .write.partitionBy("source_file").text(f"{workdir}/trips"))
    lines.where("path = 'lookup/zone_lookup.csv'").orderBy("line_no").select("line").coalesce(1).write.text(f"{workdir}/zones")
    assert jobs.main(["run", "--trips", f"{workdir}/trips/*/*.txt", "--zones", f"{workdir}/zones",
                      "--out", f"{workdir}/out", "--input-format", "csv", "--reports", "pickup_zones"]) == 0
    t = prepare_trips(parse_trip_lines(lines).drop("path", "line_no"), parse_zone_lines(lines))
    back = read_report(spark, f"{workdir}/out/pickup_zones", reports.pickup_zones(t).schema)
    assert_same_rows(back.collect(), reports.pickup_zones(t).collect())


def test_empty_batch_empties_the_month(spark, inputs, workdir):
    trips, zones = inputs
    path = f"{workdir}/table"
    before = jobs.append_month(spark, path, trips, zones, 3)
    other = before.where("pu_month != 3 or pu_month is null").count()
    assert before.where("pu_month = 3").count() > 0
    open_reader = jobs.read_enriched(spark, path)
    after = jobs.append_month(spark, path, trips.limit(0), zones, 3)
    assert (after.where("pu_month = 3").count(), after.count()) == (0, other)
    assert open_reader.where("pu_month = 3").count() == before.where("pu_month = 3").count()


def test_run_log_has_one_line_per_report(spark, inputs, workdir):
    trips, zones = inputs
    names = ["avg_tip", "payment_counts"]
    out = f"{workdir}/out"
    jobs.run_reports(spark, trips, zones, out, names)
    jobs.run_reports(spark, trips, zones, out, names[:1], mode="overwrite")
    assert sorted(n for n, _ in jobs.logged_reports(spark, out)) == names
    # A run that stopped after a report was committed and before its line was written:
    stopped = f"{workdir}/stopped"
    jobs.run_reports(spark, trips, zones, stopped, names[:1])
    jobs.write_report(jobs.REPORTS[names[1]](jobs.read_enriched(spark, f"{stopped}/_enriched")), f"{stopped}/{names[1]}")
    assert jobs.resume_reports(spark, trips, zones, stopped, names).count() == 0
    log = jobs.logged_reports(spark, stopped)
    assert sorted(n for n, _ in log) == names and all(t > 0 for _, t in log)


def test_resume_refuses_a_table_of_another_year(spark, inputs, workdir):
    trips, zones = inputs
    jobs.run_reports(spark, trips, zones, f"{workdir}/out", ["avg_tip"])
    with pytest.raises(ValueError, match="another year"):
        jobs.resume_reports(spark, trips, zones, f"{workdir}/out", ["avg_tip", "payment_counts"], year=2018)


def test_logs_of_several_runs_are_read_together(spark, workdir):
    for run in "ab":
        jobs.write_run_log(spark.createDataFrame([("avg_tip", 5 * 10**9)], jobs.RUN_LOG_SCHEMA), f"{workdir}/runs of/{run}")
    jobs.write_run_log(spark.createDataFrame([("avg_tip", 2 * 10**9), ("Avg_tip", 1)], jobs.RUN_LOG_SCHEMA), f"{workdir}/runs of/b")
    lines = jobs.read_run_logs(spark, f"file://{workdir}")
    assert {r["run"] for r in jobs.summarize_runs(lines).collect()} == {"runs of/a", "runs of/b"}
    times = {r["report"]: tuple(r)[1:] for r in jobs.report_times_across_runs(lines).collect()}
    assert times == {"avg_tip": (2, 4.0, 2.0, 5.0, "runs of/a"), "Avg_tip": (1, 1e-9, 1e-9, 1e-9, "runs of/b")}


def test_prepared_table_is_written_once(spark, sf0001, workdir):
    shutil.copytree(sf0001, f"{workdir}/data")
    first = catalog.prepare_trips(spark, f"{workdir}/data")
    assert set(catalog.prepare_trips(spark, f"{workdir}/data").inputFiles()) == set(first.inputFiles())
    os.utime(f"{workdir}/data/trip_records.parquet", (1, 1))
    assert not set(catalog.prepare_trips(spark, f"{workdir}/data").inputFiles()) & set(first.inputFiles())
    named = [catalog.prepare_trips(spark, sf0001, f"{workdir}/table").inputFiles() for _ in range(2)]
    assert set(named[0]) == set(named[1]) and all(f"{workdir}/table" in f for f in named[0])


def test_months_are_written_without_sorting_the_trips(spark, sf0001, workdir, monkeypatch):
    """A task that may keep a file per month open need not hold its trips in memory to sort them."""
    t = prepare_trips(load_trips(spark, sf0001), load_zones(spark, sf0001))
    before, allowed, write = spark.conf.get(OPEN_FILES_SETTING), [], DataFrameWriter.parquet

    def noted(writer, *args, **kwargs):
        allowed.append(int(spark.conf.get(OPEN_FILES_SETTING)))
        return write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    write_enriched(t, f"{workdir}/table")
    assert allowed == [12]
    assert spark.conf.get(OPEN_FILES_SETTING) == before
    assert_same_rows(read_enriched(spark, f"{workdir}/table").collect(), t.collect())
