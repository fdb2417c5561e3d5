"""Session helpers: building a session for command-line use and cutting lineage.

Library functions never create their own session; they take the caller's. The
only session state they touch is the checkpoint directory, and only when the
session has none (a local run), never on a cluster.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "cartlens") -> SparkSession:
    """A session with adaptive execution on, UTC time and no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, set from `spark.checkpoint.dir` if needed.

    A cluster names a shared folder in `spark.checkpoint.dir`; that is used as it
    is. Only a local session with no setting at all gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared checkpoint folder"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartlens-checkpoint-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the reliable checkpoint folder and return the re-read frame.

    Used where a result is reused or must be read identically twice (positions,
    iterative mining). Partitioning survives the checkpoint, so later steps keyed
    the same way do not shuffle again.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's written tables, inside the shared checkpoint folder."""
    import uuid

    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/cartlens-output/{name}-{uuid.uuid4().hex}"

