"""Storage of the enriched trip table as Parquet partitioned by pickup month.

Staging the enriched table once lets every report read only the columns
it needs from a columnar file instead of re-reading and re-joining the raw
trips. Partitioning by ``pu_month`` lets season and month filters skip
whole folders. A monthly load replaces one month by publishing a new folder
for it, see :func:`publish_month`.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.schema import ENRICHED_COLUMNS, ENRICHED_FIELDS, ENRICHED_SCHEMA
from fareflow.sources.files import path_exists

PARTITION_COLUMN = "pu_month"
MONTHS = 12
# How many files a task may have open; beyond that Spark sorts the rows.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Folder of the load log inside a table; readers of the plain files skip
# names that begin with an underscore.
LOADS = "_loads"
LOAD_FIELDS = "load long, month int, folder string"


@contextmanager
def open_files(spark: SparkSession, files: int) -> Iterator[None]:
    """Let a task that writes keep at least ``files`` files open meanwhile."""
    before = spark.conf.get(OPEN_FILES_SETTING)
    spark.conf.set(OPEN_FILES_SETTING, max(int(before), files))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_SETTING, before)


def write_enriched(t: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the enriched table partitioned by pickup month.

    No shuffle: each task writes one file per month it holds (trips arrive
    roughly in time order, so a task holds one or two months). Hashing on
    the month instead would send a whole month to one task.

    A task keeps the files of all its months open and writes each row as it
    comes. By default Spark would first sort the task's rows by month, for
    which it holds them all in memory.
    """
    with open_files(t.sparkSession, MONTHS):
        (
            t.select(*ENRICHED_COLUMNS)
            .write.mode(mode)
            .partitionBy(PARTITION_COLUMN)
            .parquet(path)
        )


def publish_month(t: DataFrame, path: str, month: int) -> None:
    """Replace one pickup month of the table at ``path`` with ``t``, which may
    be empty.

    The rows go to a folder of their own; then one small file in the table's
    load log names that folder as the month's content. The file appears in a
    single rename, so a reader sees the old month or the new one. Folders
    that no longer count stay for readers that began before.
    """
    folder = f"{LOADS}-{uuid.uuid4().hex}"
    t.select(*ENRICHED_COLUMNS).write.parquet(f"{path}/{folder}")
    number = max((r["load"] for r in _loads(t.sparkSession, path)), default=0) + 1
    row = t.sparkSession.createDataFrame([(number, month, folder)], LOAD_FIELDS)
    row.coalesce(1).write.mode("append").parquet(f"{path}/{LOADS}")


def _loads(spark: SparkSession, path: str) -> list:
    log = f"{path}/{LOADS}"
    return spark.read.schema(LOAD_FIELDS).parquet(log).collect() if path_exists(spark, log) else []


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    """Read an enriched table back in the 32-column order and types, with the
    latest load of each month that was replaced."""
    df = spark.read.option("basePath", path).schema(_storage_schema()).parquet(path)
    latest = {r["month"]: r["folder"] for r in sorted(_loads(spark, path), key=lambda r: r["load"])}
    if latest:
        df = df.where(~F.coalesce(F.col(PARTITION_COLUMN).isin(*latest), F.lit(False)))
        df = df.unionByName(spark.read.schema(df.schema).parquet(*[f"{path}/{f}" for f in latest.values()]))
    types = dict(ENRICHED_FIELDS)
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in ENRICHED_COLUMNS])


def _storage_schema():
    from pyspark.sql import types as T

    fields = [f for f in ENRICHED_SCHEMA.fields if f.name != PARTITION_COLUMN]
    fields.append(T.StructField(PARTITION_COLUMN, T.IntegerType(), True))
    return T.StructType(fields)
