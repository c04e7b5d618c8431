"""Stream history stored as partitioned Parquet, with a subdirectory per micro-batch."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.functions.dates import has_valid_date, on_days, week_start
from tillcast.sources.partitioned import PartitionedTable

# Number of hash buckets for rows without a valid date, which cannot be partitioned by week.
UNDATED_BUCKETS = 32
# Opening a micro-batch directory costs about as much as reading this many rows.
ROWS_PER_FILE_OPEN = 20_000


@dataclass(frozen=True)
class HistoryTable:
    """An append-only table that co-locates potentially matching rows in the same partition.

    The partition column, ``shelf``, is the week of ``dated_by``, or a hash bucket of ``keyed_by``
    for rows without a valid date. A micro-batch reads only the partitions and days it affects,
    however late its rows are. A partition that reaches ``max_batches`` small micro-batches is
    compacted on its next lookup.
    """

    path: str
    dated_by: str
    keyed_by: tuple[str, ...]
    max_batches: int = 16

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read all rows written so far."""
        return self._table(spark).read(_stored_schema(schema)).select(*schema.names)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a materialized micro-batch. A retry overwrites the failed attempt's output."""
        output_df = df.withColumns(
            {"shelf": self._shelf(), "batch_id": F.lit(batch_id)}
        )
        self._table(df.sparkSession).replace_partitions(output_df, "batch_id")

    def before(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return rows from earlier micro-batches for the days in ``df``. Call before appending."""
        table = self._table(df.sparkSession)
        schema = _stored_schema(df.schema)
        table.finish_pending_merge()
        if not table.has_rows():
            return df.limit(0)
        affected = (
            df.select(self._shelf(), F.to_date(self.dated_by)).distinct().collect()
        )
        partitions = {partition for partition, _ in affected}
        days = {day for _, day in affected}

        def read_prior_batches(partition_values) -> DataFrame:
            return table.read_partitions(partition_values, schema).filter(
                F.col("batch_id") < batch_id
            )

        if batch_id >= self.max_batches and (
            to_compact := self._cluttered(read_prior_batches(partitions))
        ):
            table.rewrite(
                read_prior_batches(to_compact).withColumn(
                    "batch_id", F.lit(batch_id - 1)
                )
            )
        return (
            read_prior_batches(partitions)
            .filter(on_days(self.dated_by, days))
            .select(*df.columns)
        )

    def _shelf(self) -> Column:
        bucket = F.pmod(F.xxhash64(*self.keyed_by), F.lit(UNDATED_BUCKETS))
        week = F.when(
            has_valid_date(self.dated_by), week_start(self.dated_by).cast("string")
        )
        return week.otherwise(F.format_string("undated-%d", bucket))

    def _cluttered(self, stored_df: DataFrame) -> list[str]:
        """Return the partitions to compact, whose many directories cost more to open than read."""
        stats_df = stored_df.groupBy("shelf").agg(
            F.count_distinct("batch_id").alias("batches"), F.count("*").alias("rows")
        )
        needs_compaction = (
            f"batches >= {self.max_batches} AND batches * {ROWS_PER_FILE_OPEN} > rows"
        )
        return [row.shelf for row in stats_df.filter(needs_compaction).collect()]

    def _table(self, spark: SparkSession) -> PartitionedTable:
        return _HistoryPartitions(
            spark, self.path, "shelf", (self.dated_by,), writes_in_place=True
        )


class _HistoryPartitions(PartitionedTable):
    """A table whose rewrites replace entire partitions, including all micro-batch directories."""

    def _publish(self, journal: DataFrame) -> None:
        for partition in self.partitions_of(journal):
            df = (
                journal.filter(F.col("shelf") == partition)
                .drop("shelf")
                .hint("rebalance")
            )
            writer = df.sortWithinPartitions("batch_id", *self.sorted_by).write.mode(
                "overwrite"
            )
            writer = writer.option("partitionOverwriteMode", "static").partitionBy(
                "batch_id"
            )
            writer.parquet(f"{self.path}/shelf={partition}")


def _stored_schema(schema: StructType) -> StructType:
    return StructType([*schema]).add("shelf", "string").add("batch_id", "long")
