"""Scratch storage for intermediate results that must survive executor loss.

All data is written under `spark.checkpoint.dir`, which is shared across the cluster.
"""

import tempfile
import uuid
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ledgersift.session import settings
from ledgersift.sources import files

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ledgersift-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/ledgersift-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and read it back.

    Best for data reused in several joins: the copy is columnar and gives the optimizer accurate size statistics.
    """
    return _write_and_read(df, new_scratch_path(df.sparkSession, "rows"))


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with its row count, computed in the same pass."""
    observation = Observation()
    materialized = materialize(df.observe(observation, count("*").alias("rows")))
    return materialized, observation.get["rows"]


def checkpoint_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Truncate the lineage of `df` with a reliable checkpoint, which is cheaper per iteration than a scratch table.

    The row count (`rows`) and any additional `metrics` are computed in the same pass.
    """
    get_checkpoint_dir(df.sparkSession)
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return (
        df.observe(observation, count("*").alias("rows"), *metric_columns).checkpoint(),
        observation.get,
    )


class Workspace:
    """Context manager for the scratch tables of a multi-step job. The tables are deleted on exit.

    With `drop_shuffles`, each step's shuffle files are deleted as soon as its table is written, so peak
    shuffle disk usage is that of the largest step rather than the sum of all steps. This overrides a session
    setting during each write, so disable it when steps run concurrently.
    """

    def __init__(self, spark: SparkSession, drop_shuffles: bool = True):
        self._spark = spark
        self._settings = _SHUFFLE_CLEANUP_SETTINGS if drop_shuffles else {}
        self._folder = new_scratch_path(spark, "work")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        fs, hadoop_path = files.get_fs_and_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` in the workspace. The result is only valid inside the `with` block."""
        with settings(self._spark, self._settings):
            return _write_and_read(df, f"{self._folder}/{uuid.uuid4().hex}")

    def store_counted(
        self, df: DataFrame, weight: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Like `store`, but also return the row count, or the sum of `weight` if given."""
        observation = Observation()
        total = count("*") if weight is None else F.sum(weight)
        materialized = self.store(df.observe(observation, total.alias("total")))
        return materialized, observation.get["total"] or 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize the job's result outside the workspace, so it remains valid after the `with` block."""
        with settings(self._spark, self._settings):
            return materialize(df)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
