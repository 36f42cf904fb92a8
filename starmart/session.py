"""Session helpers: where jobs keep their working tables.

Jobs that write intermediate or warehouse tables keep them under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage (HDFS, S3, ...) on a real cluster.  When the
setting is absent - a local session started by a test or a notebook - a fresh private folder becomes
the checkpoint folder of the session.
"""

from __future__ import annotations

import tempfile
import threading

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_lock = threading.Lock()


def shared_dir(spark: SparkSession) -> str:
    """Return the shared working folder of this session, creating a local one only if unset."""
    with _lock:
        context = spark.sparkContext
        value = spark.conf.get(_CHECKPOINT_KEY, None)
        if context.getCheckpointDir() is None:
            if not value and not context.master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir must name a shared folder when running on a cluster")
            context.setCheckpointDir(value or tempfile.mkdtemp(prefix="starmart-"))
        return (value or context.getCheckpointDir()).rstrip("/")


def local_session(app_name: str = "starmart", cores: int = 8, time_zone: str = "UTC") -> SparkSession:
    """A local session configured the way the library expects (used by tests and examples)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", time_zone)
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )
