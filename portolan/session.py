"""Session helpers: a tuned local session for tests and tools, and the shared work folder.

Intermediate tables (staged arrivals, dimensions, streaming state) are written under the
folder the cluster names in ``spark.checkpoint.dir``. It must be on storage every executor
can reach; this module only ever reads it, except on a local master where it is unset.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "portolan") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in _SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint directory.

    On a local master with no checkpoint directory configured, a fresh folder is made and
    registered; on a cluster an unset directory is an error, since a machine-local folder
    would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="portolan-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder, for one run's tables."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Join a storage root and a table name with exactly one separator."""
    return f"{root.rstrip('/')}/{name}"
