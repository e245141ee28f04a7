"""Session settings and the shared working folder for jobs that write."""

from __future__ import annotations

import logging
import tempfile

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

RECOMMENDED_CONF = {
    # Timestamps are encoded and bucketed in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Runtime re-planning: coalesce small shuffles, split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Writes replace only the partitions they touch (idempotent version loads).
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpoints that nothing refers to any more are removed.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "versadoc", **conf: str) -> SparkSession:
    """Return a session with the settings the library expects (UTC, AQE, dynamic overwrite)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Folder shared by all executors where jobs keep tables, checkpoints and ledgers.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh private folder, which is then registered
    as the checkpoint folder so later calls agree.
    """
    # Spark's own checkpoint folder is a new one below the configured path in every session;
    # jobs that resume need the path itself.
    context, configured = spark.sparkContext, spark.conf.get("spark.checkpoint.dir", None)
    if configured and not context.getCheckpointDir():
        context.setCheckpointDir(configured)
    if configured or context.getCheckpointDir():
        return (configured or context.getCheckpointDir()).rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="versadoc-")
    log.warning("spark.checkpoint.dir is unset; using %s for this local session", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder
