"""Session settings and the shared folder that jobs write durable state to."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Streaming state (de-duplication ids, running aggregates) kept in RocksDB on executor
# disk instead of the JVM heap, so state that grows with the stream does not run out
# of memory.
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "deckhand", driver_memory: str | None = None) -> SparkSession:
    """A session with the settings the jobs are designed for.

    AQE re-plans joins and coalesces shuffle partitions from real sizes; skew-join
    splitting handles the hot seller and hot product.  Streaming state lives in
    RocksDB.  On a cluster pass the master
    and size ``shuffle_partitions`` to the data (about 128-256 MB per partition).
    """
    builder = SparkSession.builder
    if driver_memory:
        # In local mode the driver's heap is the executors' heap too; it only takes
        # effect when this call starts the JVM.
        builder = builder.config("spark.driver.memory", driver_memory)
    return (
        builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config(STATE_STORE_CONF, ROCKSDB_PROVIDER)
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``.  Only a local session without one gets a
    fresh folder of its own; on a cluster the setting must name shared storage.
    """
    found = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(
        CHECKPOINT_CONF, None)
    if not found:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        found = jdir.get() if jdir.isDefined() else None
    if not found:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        found = tempfile.mkdtemp(prefix="deckhand-")
        spark.sparkContext.setCheckpointDir(found)
    elif not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(found)
    return found.rstrip("/")


def output_dir(spark: SparkSession, kind: str, name: str, source: str) -> str:
    """``<shared>/<kind>/<name>-<tag>``: the folder a job writes for one input folder.

    The tag is a hash of ``source``, so reruns over the same input reuse (and
    overwrite) the same tables, while different inputs never mix their partitions.
    """
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/{kind}/{name}-{tag}"
