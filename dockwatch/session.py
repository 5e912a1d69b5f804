"""Session helpers: time-zone pinning, the shared work folder and checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Instants are stored as UTC and local wall-clock times as ``timestamp_ntz``;
    some datetime functions shift NTZ values under a zone with daylight saving,
    so every job runs with a UTC session.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    The setting is read from the session.  Only a local-mode session (tests,
    a laptop) without the setting gets a fresh folder of its own; a cluster
    session without it is an error, because a machine-local folder is not
    visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="dockwatch-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/dockwatch-{purpose}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def saved(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Cuts the lineage: a lost executor costs its running tasks only, and a value that
    depends on partition numbers stays what it was. Later plans know the true size.
    ``options`` are those of the Parquet writer.
    """
    return saved_at(df, new_work_dir(df.sparkSession, purpose) + "/rows", **options)


def saved_at(df: DataFrame, path: str, **options: str) -> DataFrame:
    """As :func:`saved`, at a path of the caller, whose former rows are replaced."""
    df.write.mode("overwrite").options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scale_conf(input_bytes: int, cores: int, target_partition_bytes: int = 256 << 20
               ) -> dict[str, str]:
    """Settings sized for a run over ``input_bytes`` of input on ``cores`` executor cores.

    Shuffle partitions are chosen so that each holds about ``target_partition_bytes``
    (at least two waves of tasks over the cores), input splits match that size, and AQE
    coalesces small partitions, splits skewed ones in joins and rebalances writes.
    Apply with ``SparkSession.builder.config(map=...)`` or ``--conf`` flags.
    """
    parts = max(2 * cores, -(-input_bytes // target_partition_bytes))
    size = str(target_partition_bytes)
    return {
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
