"""Intermediate results written to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillcast.session import settings
from tillcast.sources.files import resolve_hadoop_path

# Upstream shuffle files are no longer needed once a DataFrame is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillcast-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    path = (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/tillcast-{label}-{uuid.uuid4().hex}"
    )
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame that reads them back.

    This truncates the lineage of iterative jobs and provides accurate sizes for join planning.
    """
    return _materialize_to_parquet(rows, create_scratch_dir(rows.sparkSession, "step"))


def materialize_counting(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and count the rows matching a SQL condition in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.count_if(F.expr(condition)).alias("rows"))
    )
    return materialized_df, observation.get["rows"]


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` until the block exits. Write any derived results inside the block."""
    scratch_dir = create_scratch_dir(rows.sparkSession, "step")
    try:
        yield _materialize_to_parquet(rows, scratch_dir)
    finally:
        file_system, hadoop_path = resolve_hadoop_path(rows.sparkSession, scratch_dir)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


class RollingCheckpoint(ExitStack):
    """Context manager that checkpoints each loop iteration and deletes the previous checkpoint."""

    def store(self, rows: DataFrame) -> DataFrame:
        with self.pop_all():
            return self.enter_context(held(rows))


def _materialize_to_parquet(rows: DataFrame, scratch_dir: str) -> DataFrame:
    spark = rows.sparkSession
    path = f"{scratch_dir}/rows"
    with settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
