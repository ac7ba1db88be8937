"""Session helpers: building a session for command-line use and locating the
shared folder where jobs keep checkpoints and staging data."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job of this library relies on: adaptive execution for
# runtime partition coalescing and skew splitting, UTC as the session zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "recordflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and staging data.

    Read from ``spark.checkpoint.dir``; when the session leaves it unset the
    folder defaults to one beside the catalog warehouse, which is shared
    storage on a cluster, and is registered as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_recordflow_checkpoints"
    try:
        context = spark.sparkContext
    except Exception:  # a remote (Connect) session has no local context to register with
        context = None
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-before-used folder under :func:`checkpoint_root`."""
    return f"{checkpoint_root(spark)}/recordflow-{purpose}-{uuid.uuid4().hex[:12]}"


def new_namespace(prefix: str = "recordflow") -> str:
    """A unique catalog namespace name, so concurrent runs never collide."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
