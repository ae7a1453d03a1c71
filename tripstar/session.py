"""Session helpers: a tuned session for batch jobs and the shared work folder.

Jobs that write (warehouse builds, stream checkpoints, lineage cuts) need a
folder every executor can reach. The cluster names it in
``spark.checkpoint.dir``; we read it from the session and never fall back to a
machine-local folder unless Spark itself runs on one machine (``local`` master).
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings a session should carry whatever the scale: adaptive execution
# re-plans joins and coalesces small shuffle partitions at runtime, skew-join
# handling splits a hot key's partition, the time zone is fixed so that no
# result depends on the host, and streaming state lives in RocksDB on disk.
BATCH_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tripstar",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`BATCH_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BATCH_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by the cluster, from ``spark.checkpoint.dir``.

    On a ``local`` master an unset folder is replaced by a fresh temporary one
    (all tasks run on this machine); on a cluster an unset folder is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder all executors share")
    local = tempfile.mkdtemp(prefix="tripstar-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_id() -> str:
    """A unique id that sorts by creation time (UTC, microseconds)."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/tripstar/{label}-{new_id()}"
