"""Session helpers: checkpoint and state locations.

Lineage is cut with reliable checkpoints in the shared folder the cluster
names in ``spark.checkpoint.dir``.  The setting is read from the session; a
private folder is created only for a local session where it is unset (as in
tests), never on a cluster, where a machine-local folder would not survive
the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting it from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
            )
        configured = tempfile.mkdtemp(prefix="tallyline-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def state_root(spark: SparkSession) -> str:
    """Base folder for streaming checkpoints and job state: ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    return tempfile.mkdtemp(prefix="tallyline-state-")


def new_state_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the state root for one run of ``job``."""
    return f"{state_root(spark)}/tallyline/{job}/{uuid.uuid4().hex}"


def build_session(app: str = "tallyline", master: str | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution on; extra settings are passed through."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Streaming state (seen catalog codes, running counts) can outgrow
        # executor memory; RocksDB keeps it on local disk, backed by the checkpoint.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        b = b.config(k, v)
    return b.getOrCreate()


def cluster_settings(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings sized for an input of ``input_bytes`` on ``total_cores`` cores.

    Shuffle partitions start at about one per ``target_partition_bytes`` of
    input (at least two waves of tasks) and adaptive execution coalesces the
    small ones at run time, splits skewed ones, and turns joins whose
    measured side is small into broadcast joins.  Scans read splits of the
    same size, so every task's working set fits executor memory.
    """
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }
