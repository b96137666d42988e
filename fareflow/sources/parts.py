"""Parquet tables that are updated part by part.

A part is one combination of the partition columns, such as a pickup year and
month. An update writes the new content of the parts it changes to a folder
of its own. One small file in the table's log then makes that folder current
for those parts. The file appears in a single rename, so readers see all of
an update or nothing of it, and an update that stopped half-way leaves no
trace in the table. Parts that an update does not name stay as stored.
Folders that no longer count stay for readers that began before.

A table has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.sources.files import path_exists

LOG = "_log"
# ``label`` is the caller's number for the update; ``part`` is NULL in the
# one line of an update that changes nothing.
LOG_FIELDS = "number long, label long, folder string, part string"


def part_name(columns: Sequence[str]) -> Column:
    """The name of a row's part: its partition values joined by slashes."""
    return F.concat_ws("/", *[F.col(c).cast("string") for c in columns])


def log_table(spark: SparkSession, path: str) -> DataFrame:
    """The table's updates: one row per update and part that it replaced."""
    log = f"{path}/{LOG}"
    return spark.read.schema(LOG_FIELDS).parquet(log) if path_exists(spark, log) else spark.createDataFrame([], LOG_FIELDS)


def read_log(spark: SparkSession, path: str) -> list[Row]:
    """The log in order of the updates. It holds a line per update and part,
    never per row, so the driver can hold it."""
    lines = log_table(spark, path).collect() if path_exists(spark, f"{path}/{LOG}") else []
    return sorted(lines, key=lambda line: line["number"])


def last_update(log: Sequence[Row]) -> int:
    """Number of the newest update, 0 for a table without any."""
    return log[-1]["number"] if log else 0


def new_folder(number: int) -> str:
    """A name, not used before, for the folder of an update."""
    return f"update={number}-{uuid.uuid4().hex[:8]}"


def replace_parts(rows: DataFrame, path: str, columns: Sequence[str], parts: Sequence[str],
                  number: int, label: int, folder: str) -> None:
    """Make ``rows`` the whole content of ``parts``; a part without rows is
    emptied. ``parts`` may be empty, which only logs the update.

    Each part gets sub-folders named by ``columns``. A table of few rows in
    many parts passes no columns: its parts then share files, and readers
    pick the current rows.
    """
    spark = rows.sparkSession
    if parts:
        rows.write.partitionBy(*columns).parquet(f"{path}/{folder}")
    replaced = F.explode_outer(F.array(*[F.lit(p) for p in parts]).cast("array<string>"))
    (
        spark.range(0, 1, 1, 1)
        .select(F.lit(number).cast("long").alias("number"), F.lit(label).cast("long").alias("label"),
                F.lit(folder).alias("folder"), replaced.alias("part"))
        .write.mode("append").parquet(f"{path}/{LOG}")
    )


def read_parts(spark: SparkSession, path: str, schema: T.StructType, columns: Sequence[str],
               log: Sequence[Row] | None = None) -> DataFrame:
    """The current content of the table, or its content as of ``log``. Files
    of replaced parts are skipped by their folder names, if they have any."""
    log = read_log(spark, path) if log is None else log
    current = {line["part"]: line["folder"] for line in log if line["part"] is not None}
    if not current:
        return spark.createDataFrame([], schema)
    folders = sorted(set(current.values()))
    stored = T.StructType([*schema.fields, T.StructField("update", T.StringType())])
    df = spark.read.schema(stored).option("basePath", path).parquet(*[f"{path}/{f}" for f in folders])
    live = [f"{folder.removeprefix('update=')}/{part}" for part, folder in current.items()]
    return df.where(F.concat_ws("/", "update", part_name(columns)).isin(live)).select(*schema.names)
