"""Spark session helpers and durable lineage cuts."""

from __future__ import annotations

import gc
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "ledgerloom", shuffle_partitions: int = 8) -> SparkSession:
    """A session configured the way the jobs expect: adaptive execution with skew handling, UTC, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, taking it from ``spark.checkpoint.dir``.

    On a cluster the folder must be shared storage that survives executor loss, so an unset
    setting is an error there. Only a local session falls back to a fresh scratch folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-checkpoint-"))
    else:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for reliable checkpoints")
    return sc.getCheckpointDir()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the reliable checkpoint folder and cut its lineage.

    Used where a result is read more than once and must be identical each time, for example
    range-partitioned rows whose bucket numbers feed both a count and a numbering.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def stage_table(df: DataFrame, label: str, folders_by: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet under the reliable checkpoint folder and read it back.

    The written table cuts the lineage (an executor lost later never forces a recompute of the
    upstream stages) and gives the optimizer exact sizes. Each call writes a new folder. With
    ``folders_by``, a filter on that column reads only the folders it names.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/ledgerloom-{label}-{uuid.uuid4().hex}"
    (df.write.partitionBy(folders_by) if folders_by else df.write).parquet(path)
    if _passing:
        _passing[-1].append(path)
    return spark.read.parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    It deletes them when their plans are collected as garbage, which may otherwise be after the disk is full.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


#: Paths staged inside the blocks of ``passing_tables`` that are open, innermost last.
_passing: list[list[str]] = []


@contextmanager
def passing_tables(spark: SparkSession, keep: int = 1) -> Iterator[None]:
    """Delete the tables that the block stages when it ends, except the last ``keep``, and release its shuffles.

    Whatever is read after the block must be one of the tables kept.
    """
    staged: list[str] = []
    _passing.append(staged)
    try:
        yield
    finally:
        _passing.remove(staged)
        for path in staged[:-keep]:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        if _passing:
            _passing[-1].extend(staged[-keep:])
        release_shuffles(spark)
