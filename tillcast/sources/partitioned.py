"""Partitioned Parquet tables that are updated by overwriting only the affected partitions."""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.session import SMALL_SCAN_CONF, settings
from tillcast.sources.files import exists, touch
from tillcast.sources.scratch import held
from tillcast.sources.tables import literal_table

PartitionValue = date | int | str | None

# File limit for writing a partition without a shuffle: FEW_FILES plus one per ROWS_PER_EXTRA_FILE.
FEW_FILES = 8
ROWS_PER_EXTRA_FILE = 10_000

# Spark's partition directory name for nulls and empty strings.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_COALESCE_CACHED_KEY = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def build_partition_glob(column: str, values: Iterable[PartitionValue]) -> str:
    """Build a glob that matches the partition directories for ``values``.

    Characters that Spark may have escaped become wildcards, so string values can match extra
    directories. Callers should also filter on the column.
    """
    str_values = ("" if value is None else str(value) for value in values)
    patterns = [
        re.sub(r"[^A-Za-z0-9-]+", "*", text) or _NULL_PARTITION for text in str_values
    ]
    return f"{column}={{{','.join(patterns)}}}"


def read_folders(
    spark: SparkSession, path: str, pattern: str, schema: StructType | str
) -> DataFrame:
    """Read the partitions that match ``pattern``, if any, without listing the others."""
    if not exists(spark, f"{path}/{pattern}"):
        return literal_table(spark, [], schema)
    # Use one listing task per core instead of one per directory.
    with settings(
        spark, {_LISTING_PARALLELISM_KEY: spark.sparkContext.defaultParallelism}
    ):
        return (
            spark.read.schema(schema)
            .option("basePath", path)
            .parquet(f"{path}/{pattern}")
        )


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer Parquet table, partitioned by date or bucket number.

    In both cases the partition count does not grow with the row count, so a job can safely collect
    the list of affected partitions. Files are sorted by ``sorted_by``, so filters on those columns
    can skip data within a partition.

    With ``writes_in_place``, a write first checks how rows are distributed across tasks and
    shuffles only the partitions that would produce many small files. The input must be cheap to
    re-read.
    """

    spark: SparkSession
    path: str
    partition: str
    sorted_by: tuple[str, ...] = ()
    writes_in_place: bool = False

    def has_rows(self) -> bool:
        """Return whether any partition has been written."""
        return exists(self.spark, f"{self.path}/{self.partition}=*")

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the full table, or return an empty DataFrame if nothing has been written."""
        return read_folders(self.spark, self.path, f"{self.partition}=*", schema)

    def read_partitions(
        self, values: Iterable[PartitionValue], schema: StructType | str
    ) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        return read_folders(
            self.spark, self.path, build_partition_glob(self.partition, values), schema
        )

    def partitions_of(self, df: DataFrame) -> list[PartitionValue]:
        """Collect the distinct partition values in ``df``."""
        return [row[0] for row in df.select(self.partition).distinct().collect()]

    def is_loaded(self) -> bool:
        """Return whether the table is initialised, rather than new or partially loaded."""
        return (
            self._is_marked("load_done")
            or self.has_rows()
            and not self.is_half_loaded()
        )

    def is_half_loaded(self) -> bool:
        """Return whether the initial load has started but not completed."""
        return self._is_marked("load_begun") and not self._is_marked("load_done")

    @contextmanager
    def first_load(self) -> Iterator[None]:
        """Wrap the initial load in start and end markers so it can be retried if interrupted.

        Raises ``FileExistsError`` if already loaded, since reloading would undo all later changes.
        """
        if self.is_loaded():
            raise FileExistsError(f"{self.path} already holds a table")
        touch(self.spark, f"{self.path}/_load_begun")
        yield
        touch(self.spark, f"{self.path}/_load_done")

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df`` using :meth:`first_load`."""
        with self.first_load():
            self.replace_partitions(df)

    def replace_partitions(self, df: DataFrame, *subpartition_cols: str) -> None:
        """Overwrite the partitions in ``df``, or only its subpartitions if columns are given.

        Keeps the file count per partition low while still splitting large partitions across tasks.
        ``df`` must not be derived from the data it overwrites; use :meth:`merge` for that.
        """
        # Opening a file has a fixed overhead, so spread even small partitions across all cores.
        write_conf = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
        with settings(
            df.sparkSession,
            write_conf | SMALL_SCAN_CONF if self.writes_in_place else write_conf,
        ):
            df = self._gathered(df)
            df = df.sortWithinPartitions(
                self.partition, *subpartition_cols, *self.sorted_by
            )
            writer = df.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy(self.partition, *subpartition_cols).parquet(self.path)

    def recompute(self, partitions: Iterable[date], df: DataFrame) -> None:
        """Overwrite the given partitions with ``df``, truncating any that have no rows in it."""
        with held(df) as df:
            self.replace_partitions(df)
            empty_partitions = set(partitions) - set(self.partitions_of(df))
            for directory in (
                f"{self.path}/{self.partition}={value}" for value in empty_partitions
            ):
                if exists(self.spark, directory):
                    df.drop(self.partition).limit(0).write.mode("overwrite").parquet(
                        directory
                    )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        change_id: int | None = None,
    ) -> None:
        """Merge ``changes_df`` into the affected partitions using :meth:`rewrite`.

        ``merge_fn`` reduces the union of existing rows and changes to the new partition contents.
        Replaying the latest ``change_id``, as a restarted stream does, is idempotent: it only
        completes that merge, so aggregates are not double-counted.
        """
        if self.is_half_loaded():
            raise RuntimeError(
                f"the first load of {self.path} was cut off; run it again"
            )
        self.finish_pending_merge()
        if change_id is not None and exists(
            self.spark, f"{self._journal}/_change_{change_id}"
        ):
            return
        try:
            combined_df = changes_df
            if self.has_rows():
                with settings(changes_df.sparkSession, {_COALESCE_CACHED_KEY: "true"}):
                    affected_partitions = self.partitions_of(changes_df.persist())
                combined_df = changes_df.unionByName(
                    self.read_partitions(affected_partitions, changes_df.schema)
                )
            self.rewrite(merge_fn(combined_df), change_id)
        finally:
            changes_df.unpersist()

    def rewrite(self, df: DataFrame, change_id: int | None = None) -> None:
        """Overwrite partitions with a DataFrame derived from those same partitions.

        Rows are staged in a write-ahead journal before any partition is overwritten, so an
        interrupted rewrite loses no data and is completed by :meth:`finish_pending_merge`.
        """
        df.write.mode("overwrite").parquet(self._journal)
        marker_id = uuid.uuid4() if change_id is None else change_id
        touch(self.spark, f"{self._journal}/_change_{marker_id}")
        self._publish(self.spark.read.schema(df.schema).parquet(self._journal))
        touch(self.spark, f"{self._journal}/_published")

    def finish_pending_merge(self) -> None:
        """Publish the journal if it is complete and has not been published yet."""
        is_complete = exists(self.spark, f"{self._journal}/_change_*")
        if is_complete and not exists(self.spark, f"{self._journal}/_published"):
            self._publish(self.spark.read.parquet(self._journal))
            touch(self.spark, f"{self._journal}/_published")

    @property
    def _journal(self) -> str:
        return f"{self.path}/_journal/rows"

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` where needed to avoid writing many small files per partition."""
        if not self.writes_in_place:
            return df.hint("rebalance", self.partition)
        task_ids_df = df.select(self.partition, F.spark_partition_id().alias("_task"))
        within_file_limit = (
            F.count("*") <= FEW_FILES + F.sum("count") / ROWS_PER_EXTRA_FILE
        )
        partition_checks = (
            task_ids_df.groupBy(task_ids_df.columns)
            .count()
            .groupBy(self.partition)
            .agg(within_file_limit)
            .collect()
        )
        compact_partitions = [
            value for value, passed in partition_checks if passed and value is not None
        ]
        if not compact_partitions:
            return df.hint("rebalance", self.partition)
        if len(compact_partitions) == len(partition_checks):
            return df
        skip_shuffle = F.coalesce(
            F.col(self.partition).isin(compact_partitions), F.lit(False)
        )
        return df.filter(skip_shuffle).union(
            df.filter(~skip_shuffle).hint("rebalance", self.partition)
        )

    def _is_marked(self, marker: str) -> bool:
        return exists(self.spark, f"{self.path}/_{marker}")

    def _publish(self, journal_df: DataFrame) -> None:
        self.replace_partitions(journal_df)
