"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC dates, ANSI arithmetic, adaptive execution
# (runtime broadcast of small sides, partition coalescing and skew-join splits).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Removes the shuffle files of a query when it ends.
FILE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "ledgerlens") -> SparkSession:
    """A local session for development runs and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", os.environ.get("LEDGERLENS_DRIVER_MEMORY", "16g"))
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32m")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. A local session without one gets a
    fresh folder of its own; on a cluster a missing setting is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path.rstrip("/")
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="ledgerlens-")
        sc.setCheckpointDir(path)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work folder for one run of one job."""
    import uuid

    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _shuffle_files_cleaned(spark: SparkSession) -> Iterator[None]:
    """Queries planned inside remove their shuffle files when they end."""
    before = spark.conf.get(FILE_CLEANUP)
    spark.conf.set(FILE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(FILE_CLEANUP, before)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where one intermediate feeds several branches of a plan: the branches read
    the stored rows instead of recomputing the whole lineage, and a lost executor
    cannot force a recomputation from the raw inputs. The shuffle files that led to the
    rows go as soon as these are stored; a long job would otherwise keep all of them.
    """
    work_dir(df.sparkSession)
    with _shuffle_files_cleaned(df.sparkSession):
        return df.select("*").checkpoint(eager=True)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder path that the driver and every executor can reach; it goes when the session ends."""
    path = fresh_dir(spark, name)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return path


def store(df: DataFrame, name: str) -> DataFrame:
    """Like ``materialize``, but as compressed Parquet, for tables with a row for each day.

    They take a fraction of a checkpoint's space. What is read back has lost its partitioning.
    """
    spark = df.sparkSession
    path = shared_folder(spark, name)
    with _shuffle_files_cleaned(spark):
        df.select("*").write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
