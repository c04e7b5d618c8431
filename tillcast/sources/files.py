"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

from contextlib import closing

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches ``pattern``, which may use globs as in ``spark.read``."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read the first ``num_bytes`` bytes of a file, or the whole file if it is shorter."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(num_bytes))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def read_marker(spark: SparkSession, directory: str, name: str) -> str | None:
    """Return the value stored in a directory by :func:`write_marker_if_absent`, or ``None``."""
    fs, hadoop_path = resolve_hadoop_path(spark, f"{directory}/_{name}-*")
    markers = [
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or []
    ]
    return markers[0].removeprefix(f"_{name}-") if markers else None


def write_marker_if_absent(
    spark: SparkSession, directory: str, name: str, value: object
) -> str:
    """Persist a short value as a marker file unless one exists, and return the stored value."""
    if (existing_value := read_marker(spark, directory, name)) is not None:
        return existing_value
    touch(spark, f"{directory}/_{name}-{value}")
    return str(value)


def is_within(spark: SparkSession, path: str, directory: str) -> bool:
    """Return whether ``path`` equals or is under ``directory``, comparing fully qualified paths."""

    def qualify_path(raw_path: str) -> str:
        fs, hadoop_path = resolve_hadoop_path(spark, raw_path)
        return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    return qualify_path(path).startswith(qualify_path(directory))
