"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the analytics rely on: naive wall-clock timestamps are read as
# TIMESTAMP_NTZ and all date arithmetic happens in UTC, so no zone shifts
# creep in; AQE re-plans joins and coalesces small shuffles at run time.
# Broadcasts chosen from plan estimates are off: dimensions are broadcast
# after an explicit row-count check, and AQE may still turn a join into a
# broadcast when the measured size of a finished shuffle is small.
RECOMMENDED_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tarmac",
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    On a cluster this setting names durable shared storage and is used as
    is.  Only when it is unset (a local test session) is a fresh local
    folder created and registered as the checkpoint folder.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="tarmac-ckpt-")
        spark.sparkContext.setCheckpointDir(current)
    elif not spark.sparkContext.getCheckpointDir():
        # make DataFrame.checkpoint() usable when only the setting is present
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared folder; ``unique`` adds a fresh run id."""
    base = shared_dir(spark) + "/tarmac/" + "/".join(parts)
    if unique:
        base += "/run-" + uuid.uuid4().hex[:12]
    return base


# Target bytes per task for scans and post-shuffle partitions: large enough
# to keep task overhead small, small enough to stay in executor memory
# without heavy spilling.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def sizing_conf(input_bytes: int, total_cores: int,
                target_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Partition settings for a job over ``input_bytes`` of Parquet on
    ``total_cores`` executor cores.

    The initial shuffle partition count covers the input at the target size
    (at least three waves of tasks), and adaptive execution coalesces what
    turns out smaller; scan splits and AQE's advisory size use the same
    target.  For 100 TB on 8,000 cores this gives about 400,000 shuffle
    partitions before coalescing.
    """
    shuffle = max(3 * total_cores, -(-input_bytes // target_bytes))
    return {
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
