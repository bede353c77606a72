"""Session helpers: a tuned local session and the shared folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "postaudit") -> SparkSession:
    """A session with the settings the jobs assume: UTC, ANSI, AQE, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


#: Folders made for local sessions without the setting, by application id.
_local_folders: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write: the session's ``spark.checkpoint.dir``.

    On a cluster this must name storage every executor sees. Only a local-mode
    session without the setting gets a fresh folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context = spark.sparkContext
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    if context.applicationId not in _local_folders:
        _local_folders[context.applicationId] = tempfile.mkdtemp(prefix="postaudit-")
    return _local_folders[context.applicationId]


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/postaudit/{job}/{uuid.uuid4().hex}"
