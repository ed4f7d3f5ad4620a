"""Session construction and the shared work folder."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

#: Settings every fleetscope job relies on: UTC wall time, adaptive execution.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints staged by the jobs are removed by Spark once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
#: Whether Spark removes a query's shuffle files as soon as the query has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "fleetscope",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage intermediate tables write below it, never
    to a machine-local folder.  The setting must be present.

    Once a step is staged, nothing reads its shuffle files again.  Unless the
    session says otherwise they are removed at once: a job of many steps would
    else fill the executors' disks with them.
    """
    if spark.conf.get(FREE_SHUFFLES, None) is None:
        spark.conf.set(FREE_SHUFFLES, "true")
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("spark.checkpoint.dir is not set; name a shared folder for staged tables")
        # A single-machine session has no shared storage to name; a private folder serves.
        import tempfile

        path = tempfile.mkdtemp(prefix="fleetscope-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder below the shared folder."""
    return f"{shared_dir(spark)}/fleetscope/{name}-{uuid.uuid4().hex[:12]}"


def stage(df):
    """Checkpoint ``df`` eagerly to the shared folder: later steps read it back instead of recomputing it,
    and its lineage is cut (a lost executor recomputes from here)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
