"""Streaming query startup, and sinks that append or merge micro-batches into a table."""

import functools
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.sources.files import exists, write_marker_if_absent, read_marker
from tillcast.sources.partitioned import PartitionedTable
from tillcast.sources.watched import StreamSource, ParsedPerBatch, Transform


@dataclass(frozen=True)
class RunConfig:
    """Checkpoint location and trigger settings for a streaming query.

    A query resumes from its checkpoint. Outputs identify micro-batches only by batch id, so each
    output is tied to one checkpoint, and outputs written with a different one are rejected.
    """

    checkpoint: str
    available_now: bool = False
    interval: str = "0 seconds"

    def append_files(
        self, stream: DataFrame, output: str, file_format: str, **options
    ) -> StreamingQuery:
        """Append a stream to a file sink at ``output``."""
        writer = stream.writeStream.format(file_format).options(**options, path=output)
        return self._start(stream.sparkSession, writer, [output])

    def for_each_batch(
        self,
        handler: Callable[..., None],
        inputs: Sequence[StreamSource],
        outputs: Sequence[str],
    ) -> StreamingQuery:
        """Call ``handler`` for each micro-batch with the batch id and one DataFrame per input."""
        sources = [
            (
                source
                if isinstance(source, ParsedPerBatch)
                else ParsedPerBatch(source, lambda df: df)
            )
            for source in inputs
        ]
        sources_by_name = {f"input_{idx}": source for idx, source in enumerate(sources)}
        struct_dfs = [
            source.stream.select(F.struct("*").alias(name))
            for name, source in sources_by_name.items()
        ]
        stream = functools.reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), struct_dfs
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            input_dfs = (
                batch_df.filter(F.isnotnull(name)).select(f"{name}.*")
                for name in sources_by_name
            )
            handler(
                batch_id, *(source.parse(df) for source, df in zip(sources, input_dfs))
            )

        return self._start(
            stream.sparkSession, stream.writeStream.foreachBatch(process_batch), outputs
        )

    def _start(
        self, spark: SparkSession, writer, outputs: Sequence[str]
    ) -> StreamingQuery:
        checkpoint_id = write_marker_if_absent(
            spark, self.checkpoint, "owner", uuid.uuid4().hex
        )
        is_first_run = not exists(spark, f"{self.checkpoint}/offsets/[0-9]*")
        for output in outputs:
            owner_id = read_marker(spark, output, "owner")
            if owner_id != checkpoint_id and (
                owner_id or is_first_run and exists(spark, f"{output}/[^_.]*")
            ):
                raise ValueError(
                    f"{output} was not written with the checkpoint {self.checkpoint}"
                )
        for output in outputs:
            write_marker_if_absent(spark, output, "owner", checkpoint_id)

        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.available_now:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=self.interval).start()


def start_parquet_append(
    stream: DataFrame, output: str, run: RunConfig
) -> StreamingQuery:
    """Append a stream's rows unchanged to a Parquet directory for batch jobs to read."""
    return run.append_files(stream, output, "parquet")


def start_incremental_merge(
    stream: StreamSource,
    path: str,
    partition_column: str,
    summarise: Transform,
    combine: Transform,
    run: RunConfig,
) -> StreamingQuery:
    """Aggregate each micro-batch with ``summarise`` and merge it into a table exactly once."""

    def merge_batch(batch_id: int, batch_df: DataFrame) -> None:
        table = PartitionedTable(batch_df.sparkSession, path, partition_column)
        table.merge(summarise(batch_df), combine, change_id=batch_id)

    return run.for_each_batch(merge_batch, [stream], [path])
