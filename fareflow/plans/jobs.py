"""Batch jobs: run the report catalogue, resume an interrupted run,
summarise saved run logs and load trips month by month.

``run_reports`` reads and prepares the raw trips once, stages the enriched
table as Parquet (partitioned by pickup month) in the run's output folder,
and computes every chosen report from the staged table, so each report
reads only its own columns and months; a resumed run reuses the staging. Each report is written to
its own headered CSV folder and its timing is appended to the run log as
soon as it completes, so an interrupted run keeps the timings it made and
:func:`resume_reports` can pick up where it stopped.

Command line::

    python -m fareflow.plans.jobs run --trips PATH --zones PATH --out DIR \\
        [--reports a,b,...] [--mode overwrite] [--input-format csv|parquet]
    python -m fareflow.plans.jobs resume --trips PATH --zones PATH --out DIR
    python -m fareflow.plans.jobs summarize --logs PATH
"""

from __future__ import annotations

import argparse
import hashlib
import re
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators.prepare import DEFAULT_YEAR, prepare_trips
from fareflow.plans.reports import DEFAULT_RUN, REPORTS, SMALL_REPORTS
from fareflow.session import scratch_dir
from fareflow.sources.enriched import PARTITION_COLUMN, publish_month, read_enriched, write_enriched
from fareflow.sources.files import (
    RUN_LOG_SCHEMA,
    path_exists,
    read_trip_csv,
    read_zone_csv,
    write_report,
    write_run_log,
)
from fareflow.sources.tables import read_trip_table, read_zone_table

RUN_LOG_FOLDER = "run_log"
STAGED_FOLDER = "_enriched"
ORIGIN_FOLDER = "_enriched_from"


def report_committed(spark: SparkSession, out_dir: str, name: str) -> bool:
    """A report is complete when its folder holds the commit marker that
    Spark writes after all of its parts."""
    return path_exists(spark, f"{out_dir}/{name}/_SUCCESS")


def check_report_names(names: Sequence[str] | None) -> list[str]:
    """The chosen reports in run order; unknown names are an error."""
    chosen = list(DEFAULT_RUN if names is None else names)
    unknown = [n for n in chosen if n not in REPORTS]
    if unknown:
        raise ValueError(f"unknown report names: {', '.join(unknown)}")
    return chosen


def load_inputs(spark: SparkSession, trips_path: str, zones_path: str,
                input_format: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """Raw trips and the zone lookup from Parquet tables or CSV files."""
    if input_format == "parquet":
        return read_trip_table(spark, trips_path), read_zone_table(spark, zones_path)
    if input_format == "csv":
        return read_trip_csv(spark, trips_path), read_zone_csv(spark, zones_path)
    raise ValueError(f"input_format must be 'parquet' or 'csv', not {input_format!r}")


def balanced(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster when the input arrives in far fewer splits
    than there are task slots (a few large files or row groups), so that most
    of the cluster would idle; other inputs are left as they are, without a
    shuffle."""
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without a local context (Spark Connect) plan splits on
        # the server; leave the input as it is.
        return df
    return df.repartition(slots) if 4 * splits <= slots else df


def stage_enriched(spark: SparkSession, trips: DataFrame, zones: DataFrame, year: int = DEFAULT_YEAR,
                   path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Prepare the trips of ``year`` once and stage them as Parquet
    partitioned by pickup month (by default in a new folder under the
    shared checkpoint folder); returns the staged table, the input of
    every report."""
    path = path or scratch_dir(spark, "enriched")
    write_enriched(prepare_trips(balanced(trips), zones, year), path, mode=mode)
    return read_enriched(spark, path)


def staged_for_run(spark: SparkSession, trips: DataFrame, zones: DataFrame, out_dir: str, year: int,
                   resuming: bool, overwrite: bool = False) -> DataFrame:
    """The enriched table of a report run, kept in the run's output folder
    (``_enriched``; the underscore hides it from readers of the folder).

    When ``resuming``, a staging committed by the interrupted attempt is
    read as it is, so the raw input is not read again; it is an error if it
    came from other input files or another year. A staging left half written
    is replaced. A new run always stages afresh (replacing an
    old staging only with ``overwrite``).
    """
    path, origin = f"{out_dir}/{STAGED_FOLDER}", f"{out_dir}/{ORIGIN_FOLDER}"
    files = sorted([*trips.inputFiles(), *zones.inputFiles()])
    source = hashlib.sha256("\n".join([str(year), *files]).encode()).hexdigest()
    if resuming and path_exists(spark, f"{path}/_SUCCESS"):
        if path_exists(spark, origin) and spark.read.text(origin).first()[0] != source:
            raise ValueError(f"{path} was prepared from other input files or another year; start a new run")
        return read_enriched(spark, path)
    spark.createDataFrame([(source,)], "value string").coalesce(1).write.mode("overwrite").text(origin)
    mode = "overwrite" if (resuming or overwrite) else "errorifexists"
    return stage_enriched(spark, trips, zones, year, path, mode=mode)


def _run(spark: SparkSession, t: DataFrame, out_dir: str, names: list[str], mode: str) -> DataFrame:
    log: list[tuple[str, int]] = []
    for name in names:
        start = time.perf_counter_ns()
        write_report(REPORTS[name](t), f"{out_dir}/{name}", mode=mode, single_file=name in SMALL_REPORTS)
        elapsed = max(time.perf_counter_ns() - start, 1)
        entry = (name, elapsed)
        log.append(entry)
        write_run_log(spark.createDataFrame([entry], RUN_LOG_SCHEMA), f"{out_dir}/{RUN_LOG_FOLDER}")
    return spark.createDataFrame(log, RUN_LOG_SCHEMA)


def logged_reports(spark: SparkSession, out_dir: str) -> list[tuple[str, int]]:
    """The run log of an output folder: report and nanoseconds of each line."""
    path = f"{out_dir}/{RUN_LOG_FOLDER}"
    if not path_exists(spark, path):
        return []
    lines = parse_run_log_lines(read_run_logs(spark, path)).where("report is not null")
    return [(r["report"], int(r["elapsed_ns"])) for r in lines.collect()]


def _finish_times(spark: SparkSession, folders: list[str]) -> list[int]:
    """When the newest part of each folder was written, in nanoseconds."""
    newest = F.unix_micros(F.max("modificationTime"))
    return [(spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f).agg(newest).first()[0] or 0) * 1000
            for f in folders]


def log_unlogged(spark: SparkSession, out_dir: str, names: list[str]) -> None:
    """Add the log lines of finished reports that a stopped run did not get
    to write. Reports run one after the other, so a report took the time
    since the folder before it was finished."""
    known = {name for name, _ in logged_reports(spark, out_dir)}
    done = [n for n in names if report_committed(spark, out_dir, n)]
    if set(done) <= known:
        return
    before = [f"{out_dir}/{STAGED_FOLDER}"] if path_exists(spark, f"{out_dir}/{STAGED_FOLDER}/_SUCCESS") else []
    times = _finish_times(spark, before + [f"{out_dir}/{n}" for n in done])
    found = [(n, max(1, at - max((t for t in times if t < at), default=at)))
             for n, at in zip(done, times[len(before):]) if n not in known]
    write_run_log(spark.createDataFrame(found, RUN_LOG_SCHEMA), f"{out_dir}/{RUN_LOG_FOLDER}")


def run_reports(spark: SparkSession, trips: DataFrame, zones: DataFrame, out_dir: str,
                names: Sequence[str] | None = None, mode: str = "errorifexists",
                year: int = DEFAULT_YEAR) -> DataFrame:
    """Compute and write the chosen reports, in sequence, one CSV folder
    each; returns the run log (``report``, ``elapsed_ns``).

    Unknown names fail before anything is read or written; an existing
    report folder fails unless ``mode`` is ``overwrite``; the first failing
    report stops the run.
    """
    chosen = check_report_names(names)
    if mode not in ("errorifexists", "error", "overwrite"):
        raise ValueError("mode must be 'errorifexists' or 'overwrite'")
    if mode != "overwrite":
        existing = [n for n in chosen + [STAGED_FOLDER] if path_exists(spark, f"{out_dir}/{n}")]
        if existing:
            raise FileExistsError(f"output folders already exist: {', '.join(existing)}")
    elif old := logged_reports(spark, out_dir):
        kept = [line for line in old if line[0] not in chosen]
        write_run_log(spark.createDataFrame(kept, RUN_LOG_SCHEMA), f"{out_dir}/{RUN_LOG_FOLDER}", mode="overwrite")
    t = staged_for_run(spark, trips, zones, out_dir, year, resuming=False, overwrite=mode == "overwrite")
    return _run(spark, t, out_dir, chosen, mode)


def resume_reports(spark: SparkSession, trips: DataFrame, zones: DataFrame, out_dir: str,
                   names: Sequence[str] | None = None, year: int = DEFAULT_YEAR) -> DataFrame:
    """Finish an interrupted run: compute only the chosen reports without a
    committed folder, replacing half-written output; completed folders are
    left untouched. Returns the log of the reports computed now."""
    chosen = check_report_names(names)
    log_unlogged(spark, out_dir, chosen)
    todo = [n for n in chosen if not report_committed(spark, out_dir, n)]
    if not todo:
        return spark.createDataFrame([], RUN_LOG_SCHEMA)
    t = staged_for_run(spark, trips, zones, out_dir, year, resuming=True)
    return _run(spark, t, out_dir, todo, "overwrite")


# ---------------------------------------------------------------------------
# Saved run logs

# A timing line: "(name,number)", spaces around parts allowed; the number
# is an integer, a decimal or a Java-style exponent double in nanoseconds.
RUN_LOG_LINE = r"^\s*\(\s*([^,()\s][^,()]*?)\s*,\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*\)\s*$"


def parse_run_log_lines(lines: DataFrame) -> DataFrame:
    """Run folder, report name and elapsed nanoseconds of each log line;
    name and nanoseconds are NULL for a bad (blank or truncated) line."""
    valid = F.col("line").rlike(RUN_LOG_LINE)
    return lines.select(
        F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("run"),
        F.when(valid, F.regexp_extract("line", RUN_LOG_LINE, 1)).alias("report"),
        F.when(valid, F.regexp_extract("line", RUN_LOG_LINE, 2).try_cast("double")).alias("elapsed_ns"),
    )


def summarize_runs(lines: DataFrame) -> DataFrame:
    """One row per run folder: valid timing lines, total, mean, shortest
    and longest report time in seconds, and the count of bad lines."""
    parsed = parse_run_log_lines(lines).withColumn("_s", F.col("elapsed_ns") / F.lit(1e9))
    return parsed.groupBy("run").agg(
        F.count("report").alias("report_count"),
        F.sum("_s").alias("total_seconds"),
        F.avg("_s").alias("avg_seconds"),
        F.min("_s").alias("min_seconds"),
        F.max("_s").alias("max_seconds"),
        F.count(F.when(F.col("report").isNull(), F.lit(1))).alias("bad_lines"),
    )


def report_times_across_runs(lines: DataFrame) -> DataFrame:
    """One row per report named in a valid timing line: the number of runs
    that hold it, its mean, shortest and longest time in seconds over all
    lines, and the run of the longest (of several, the first by name)."""
    times = parse_run_log_lines(lines).where("report is not null").withColumn("_s", F.col("elapsed_ns") / F.lit(1e9))
    return times.groupBy("report").agg(
        F.count_distinct("run").alias("run_count"),
        F.avg("_s").alias("avg_seconds"),
        F.min("_s").alias("min_seconds"),
        F.max("_s").alias("max_seconds"),
        F.min(F.struct((-F.col("_s")).alias("s"), "run"))["run"].alias("slowest_run"),
    )


def read_run_logs(spark: SparkSession, path: str) -> DataFrame:
    """Saved run logs in the folder ``path``, at any depth, as lines (``path``,
    ``line_no``, ``line``). Paths of files in sub-folders are relative to the
    folder, so that runs are named by their sub-folders."""
    root = re.sub(r"^[a-zA-Z][\w+.-]*:(//[^/]*)?", "", path).rstrip("/") + "/"
    file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    file = F.regexp_replace(file, r"^[a-zA-Z][\w+.-]*:(//[^/]*)?", "")
    inside = F.substring(file, len(root) + 1, 1 << 30)
    name = F.when(file.startswith(root) & inside.contains("/"), inside).otherwise(file)
    raw = spark.read.option("recursiveFileLookup", "true").text(path)
    return raw.select(name.alias("path"), F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line"))


# Reference SQL of the run summaries, over a view ``run_logs``.
SUMMARIZE_RUNS_SQL = r"""
WITH p AS (
  SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS run,
         CASE WHEN regexp_matches(line, '^\s*\(\s*([^,()\s][^,()]*?)\s*,\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*\)\s*$')
              THEN CAST(regexp_extract(line, '^\s*\(\s*([^,()\s][^,()]*?)\s*,\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*\)\s*$', 2) AS DOUBLE) / 1e9
         END AS s
  FROM run_logs)
SELECT run, count(s) AS report_count, sum(s) AS total_seconds, avg(s) AS avg_seconds,
       min(s) AS min_seconds, max(s) AS max_seconds, count(*) - count(s) AS bad_lines
FROM p GROUP BY run
"""

# Reference SQL of the report times over all runs, over a view ``run_logs``.
REPORT_TIMES_ACROSS_RUNS_SQL = r"""
WITH m AS (
  SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS run,
         regexp_extract(line, '^\s*\(\s*([^,()]*[^,()\s])\s*,\s*([-+0-9.eE]+)\s*\)\s*$', ['report', 'ns']) AS m
  FROM run_logs),
p AS (SELECT run, m.report AS report, TRY_CAST(m.ns AS DOUBLE) / 1e9 AS s FROM m WHERE TRY_CAST(m.ns AS DOUBLE) IS NOT NULL)
SELECT report, count(DISTINCT run) AS run_count, avg(s) AS avg_seconds, min(s) AS min_seconds, max(s) AS max_seconds,
       arg_min(run, (-s, run)) AS slowest_run
FROM p GROUP BY report
"""


# ---------------------------------------------------------------------------
# Monthly loads


def append_month(spark: SparkSession, table_path: str, batch: DataFrame, zones: DataFrame,
                 month: int, year: int = DEFAULT_YEAR) -> DataFrame:
    """Load one month of raw trips into the enriched table, replacing
    whatever that month held; returns the whole table afterwards.

    The batch is prepared like every other load. Other months are untouched,
    rerunning the same batch gives the same table, an empty batch empties
    the month, and readers (:func:`read_enriched`) see either the old or the
    new month, never a mix of both.
    """
    if not 1 <= month <= 12:
        raise ValueError("month must be between 1 and 12")
    start = F.make_timestamp_ntz(F.lit(year), F.lit(month), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = F.make_timestamp_ntz(F.lit(year + month // 12), F.lit(month % 12 + 1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    rows = batch.where((F.col("pickup_ts") >= start) & (F.col("pickup_ts") < end))
    prepared = prepare_trips(rows, zones, year).where(F.col(PARTITION_COLUMN) == F.lit(month))
    publish_month(prepared, table_path, month)
    return read_enriched(spark, table_path)


# ---------------------------------------------------------------------------
# Command line


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fareflow-reports", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for cmd in ("run", "resume"):
        p = sub.add_parser(cmd)
        p.add_argument("--trips", required=True, help="trip table or CSV files (path or glob)")
        p.add_argument("--zones", required=True, help="zone lookup table or CSV file")
        p.add_argument("--out", required=True, help="output folder for the report folders and run log")
        p.add_argument("--reports", default=None, help="comma-separated report names (default: all 44)")
        p.add_argument("--input-format", default="parquet", choices=["parquet", "csv"])
        p.add_argument("--year", type=int, default=DEFAULT_YEAR, help="calendar year of the trips to keep")
        if cmd == "run":
            p.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    p = sub.add_parser("summarize")
    p.add_argument("--logs", required=True, help="folder of saved run logs (one sub-folder per run)")
    args = parser.parse_args(argv)

    from fareflow.session import build_session

    spark = build_session("fareflow-reports")
    if args.command == "summarize":
        lines = read_run_logs(spark, args.logs)
        summarize_runs(lines).orderBy("run").show(truncate=False)
        report_times_across_runs(lines).orderBy("report").show(len(REPORTS), truncate=False)
        return 0
    names = args.reports.split(",") if args.reports else None
    check_report_names(names)
    trips, zones = load_inputs(spark, args.trips, args.zones, args.input_format)
    if args.command == "run":
        log = run_reports(spark, trips, zones, args.out, names, args.mode, args.year)
    else:
        log = resume_reports(spark, trips, zones, args.out, names, args.year)
    log.show(len(REPORTS), truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
