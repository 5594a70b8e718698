"""Session settings and the shared working folder.

Jobs that cut lineage or keep streaming state need a folder that every executor
can reach. On a cluster that is the folder named by ``spark.checkpoint.dir``;
this module reads it from the session and only invents one for local runs.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job in this package expects: adaptive execution with skew-join
# splitting (one segment may carry a large share of all readings), UTC, and a
# RocksDB state store so streaming state (one row per segment for the current
# state table) lives off the JVM heap, with changelog checkpoints per trigger.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "roadlens", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` (or a folder already given to
    ``SparkContext.setCheckpointDir``). Only a local session may fall back to a
    fresh folder of its own; a cluster session without the setting is a
    configuration error, because a machine-local folder is not visible to other
    executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadlens-"))
        root = sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named path for a folder under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/roadlens/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def stream_partitions(spark: SparkSession, partitions: int | None = None) -> Iterator[int]:
    """Start streaming queries with ``partitions`` shuffle (and state) partitions.

    A streaming plan cannot coalesce shuffle partitions adaptively, and a new
    query fixes its state partitions from ``spark.sql.shuffle.partitions`` when
    it starts. Within this block the setting is the cluster's default
    parallelism (or ``partitions``); a query started here keeps it for the life
    of its checkpoint. The session's own value is restored on exit.
    """
    wanted = partitions or spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(wanted))
    try:
        yield wanted
    finally:
        spark.conf.set(key, before)
