"""Session helpers: shared scratch folders and recommended settings.

Intermediate tables (staged enriched trips, graph iterations, streaming
checkpoints made for a run) go under the shared folder that the cluster
names in ``spark.checkpoint.dir``, never under a machine-local temporary
folder, so they survive the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job session should carry. Adaptive execution re-plans joins
# and coalesces small shuffle partitions at run time; skew-join handling
# splits hot partitions (one pickup zone may hold a large share of trips).
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "fareflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the running context or from ``spark.checkpoint.dir``; a
    session without one is a configuration error for jobs that need it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # Spark Connect: the server holds the setting
    if sc is not None:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        configured = configured or sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
            return (sc.getCheckpointDir() or configured).rstrip("/")
    if configured:
        return configured.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: set it to a folder on shared storage "
        "(for example hdfs:///tmp/checkpoints) before running this job"
    )


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/fareflow-{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and
    read back, to cut the lineage of iterative jobs.

    Unlike after ``checkpoint()``, Spark then knows the true size of the table.
    After a checkpoint it keeps the estimate of the plan, and estimates of
    joins multiply: some twenty rounds on, planning alone runs out of memory.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
