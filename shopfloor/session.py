"""Spark session settings and the shared working folder of the cluster."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: adaptive execution (runtime re-planning, skew-join splitting,
# partition coalescing), UTC session time and ANSI arithmetic so overflow and division by zero
# raise.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming de-duplication state can outgrow memory; RocksDB keeps it on local disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "shopfloor",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the library's settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming progress below it, so that every executor can
    read them and they outlive lost executors. Raises when no such folder is configured.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job output"
        )
    return folder.rstrip("/")


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def scale_conf(
    input_bytes: int,
    partition_bytes: int = 256 << 20,
    min_partitions: int = 200,
) -> dict[str, str]:
    """Shuffle and scan settings sized for ``input_bytes`` of input.

    Starts with about one shuffle partition per ``partition_bytes`` of input, so that no task
    has to spill heavily even before adaptive execution coalesces small partitions and splits
    skewed ones; scan splits are the same size. Pass the result as ``conf`` to
    :func:`build_session`.
    """
    partitions = max(min_partitions, int(input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
    }
