"""Session-level helpers: where jobs keep their state and how tables are found."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints, series stores and exports made by the jobs live below it, so that a lost
    executor never takes state with it. Without that setting, a folder in the warehouse is
    used, which all machines share as well.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (path or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_gridseries").rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the shared folder with the SparkContext so ``DataFrame.checkpoint`` works."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder and return the result."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def deal(df: DataFrame, size: int, each: int, *keys: str) -> DataFrame:
    """Send rows with equal ``keys`` to one task, with ``each`` of the ``size`` units of ``df`` in a task.

    Spark sizes tasks by compressed bytes. Repetitive rows take many times that room once they are
    unpacked, so where a task holds them in memory, their number has to set the number of tasks.
    """
    return df.repartition(max(size // each + 1, df.sparkSession.sparkContext.defaultParallelism), *keys)


def stash(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared folder and read it back.

    This cuts the lineage: a lost executor costs its running tasks, never the steps before.
    Spark knows the size of the result, so that joins with a small one need no shuffle.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
