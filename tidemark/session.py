"""Session settings and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for; callers on a cluster usually set these
# in their own launcher, the CLI applies them when it builds a session.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tidemark",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the SparkContext checkpoint
    directory). Jobs that cut lineage or keep streaming state write below it,
    so it must be on storage every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # Single-machine session: every task runs on this host, so a scratch
        # folder is shared by construction. Remember it for the session.
        root = tempfile.mkdtemp(prefix="tidemark-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) that all executors can reach")
    return root


def fresh_location(spark: SparkSession, kind: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tidemark/{kind}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """A plain file-system path for ``path`` (``file:`` scheme stripped).

    Python code inside tasks can only open paths on a mounted file system;
    other schemes (``hdfs:``, ``s3a:``, ...) are refused."""
    if "://" in path and not path.startswith("file:"):
        raise ValueError(f"{path!r} is not on a mounted file system")
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
