"""Utilities for running NumPy code in Spark tasks on size-limited batches of text."""

import functools
import io
import itertools
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tillcast.sources.files import resolve_hadoop_path
from tillcast.sources.scratch import create_scratch_dir

# Target Arrow batch size. Kept small because intermediate arrays use tens of bytes per input byte.
SEGMENT_BYTES = 2**21


def apply_text_udf(func: Callable[[list[bytes]], Sequence], return_type: str) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF that returns one value per row.

    ``func`` receives a segment of complete UTF-8 encoded texts, with nulls replaced by empty bytes.
    """
    distribute_package()
    _limit_arrow_batch_size()
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_segments(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[segment].to_pylist())
            for segment in split_into_segments(pc.binary_length(texts))
        ]
        return pa.concat_arrays(
            [pa.array(result, arrow_type) for result in results or [[]]]
        )

    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it in
    # every filter or expression that uses its result.
    return F.arrow_udf(process_segments, spark_type).asNondeterministic()(
        encode_utf8("text")
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch, producing any number of output rows.

    ``func`` must yield lists of columns in schema order.
    """
    distribute_package()
    _limit_arrow_batch_size()
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def encode_utf8(col_name: str) -> Column:
    """Encode a string column as UTF-8, replacing nulls with empty bytes."""
    return F.coalesce(F.col(col_name).cast("binary"), F.lit(b""))


def split_into_segments(
    sizes: pa.Array | np.ndarray, limit: int = SEGMENT_BYTES
) -> list[slice]:
    """Split rows into contiguous slices, each smaller than ``limit`` excluding its last row."""
    sizes = np.asarray(sizes, np.int64)
    segment_ids = (np.cumsum(sizes) - sizes) // limit
    boundaries = [
        *np.flatnonzero(np.diff(segment_ids, prepend=-1)).tolist(),
        len(sizes),
    ]
    return list(itertools.starmap(slice, itertools.pairwise(boundaries)))


def distribute_package() -> None:
    """Ship this package to the executors so they can import it without installing it."""
    _distribute_package_once(SparkSession.active().sparkContext.applicationId)


def _limit_arrow_batch_size() -> None:
    """Lower the maximum Arrow batch size unless the user has configured it.

    With Spark's default of 64 MB, each worker uses several times that much memory.
    """
    conf = SparkSession.active().conf
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(key, None) is None:
        conf.set(key, SEGMENT_BYTES)


@functools.cache
def _distribute_package_once(application_id: str) -> None:
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # Loaded from a --py-files archive, so the executors already have it
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    path = (
        f"{create_scratch_dir(spark, 'code')}/{package_dir.name}-{application_id}.zip"
    )
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    stream.write(buffer.getvalue())
    stream.close()
    spark.sparkContext.addPyFile(
        file_system.makeQualified(hadoop_path).toUri().toString()
    )
