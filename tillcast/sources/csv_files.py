"""Read and write CSV directories: comma-delimited, quoted with ``"``, inner quotes doubled."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillcast.functions.fields import (
    split_csv_fields_once,
    split_csv_fields,
    typed_columns_sql,
)
from tillcast.sources.csv_lines import with_header_layout
from tillcast.sources.csv_records import find_splittable_files, read_records
from tillcast.sources.scratch import materialize

# For files whose quoted fields may contain newlines. Spark's parser preallocates maxColumns
# fields and fails on a wider record. All other files are read line by line, without this limit.
MULTILINE_OPTIONS = {
    "multiLine": True,
    "escape": '"',
    "mode": "PERMISSIVE",
    "maxColumns": 500_000,
}

# By default, Spark's writer trims strings and truncates timestamps to milliseconds. Fields may
# contain newlines, so Spark's reader cannot split these files; cap the rows per file instead.
WRITE_OPTIONS = {
    "maxRecordsPerFile": 200_000,
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_FILE_NAME_SQL = "_metadata.file_path AS file_name"
# Never pack multiple files into one task. Large files get one task per block.
_ONE_TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "32m",
    # Caps blocks at the open cost so they get separate tasks, even if a platform pins both sizes.
    "spark.sql.files.minPartitionNum": 2**31 - 1,
    "spark.sql.files.maxPartitionNum": 2**31 - 1,
}


def text_schema(num_columns: int) -> StructType:
    """Build a schema that reads a record's first ``num_columns`` fields as raw strings."""
    return StructType(
        [StructField(f"_c{index}", StringType()) for index in range(num_columns)]
    )


def cast_fields(
    df: DataFrame, positions: dict[str, int | str], schema: StructType
) -> DataFrame:
    """Extract each ``schema`` column from its position in the ``fields`` array and cast it."""
    field_exprs = {
        name: f"get(fields, {position})" for name, position in positions.items()
    }
    return df.selectExpr(*typed_columns_sql(field_exprs, schema)).select(*schema.names)


def read_csv_by_header(
    spark: SparkSession, path: str, schema: StructType, *, multiline: bool = False
) -> DataFrame:
    """Read a CSV directory in one scan, resolving each file's columns from its own header.

    Spark's reader applies one file's header to all files, which silently swaps latitude and
    longitude when column order differs. Here the header is each file's first non-blank line, and
    names are matched ignoring case and surrounding spaces. Blank lines, repeated headers, unknown
    columns and extra fields are ignored; missing, empty and unparseable values become null. A
    non-empty file with no readable first line raises ``ValueError``.

    Set ``multiline`` if quoted fields may contain newlines. Large files are still read in
    parallel, at the cost of a compressed copy of their lines in the shared scratch directory.
    """
    # This scan lists its files now, so the later header listing covers all of them.
    lines_df = spark.read.text(path).selectExpr(_FILE_NAME_SQL, "value")
    headers = _Headers.read(spark, path, schema)
    if multiline:
        raw_schema = text_schema(headers.width)
        records_df = (
            spark.read.options(**MULTILINE_OPTIONS, header=True)
            .schema(raw_schema)
            .csv(path)
        )
        fields_expr = f"array({', '.join(raw_schema.names)}) AS fields"
        records_df = records_df.selectExpr(_FILE_NAME_SQL, fields_expr)
        if large_files := find_splittable_files(spark, path):
            split_df = read_records(spark, path, large_files).select(
                "file_name", _parse_record_fields(raw_schema)
            )
            records_df = records_df.filter(
                ~F.col("file_name").isin(list(large_files))
            ).union(split_df)
        records_df = headers.add_to(records_df)
    else:
        data_lines_df = headers.add_to(lines_df).filter(
            "trim(value) != '' AND value != header"
        )
        records_df = data_lines_df.withColumn("fields", split_csv_fields_once("value"))
    return cast_fields(
        records_df, {name: f"{name}_at" for name in schema.names}, schema
    )


def _parse_record_fields(raw_schema: StructType) -> Column:
    """Parse ``value`` into a ``fields`` array with the same parser used for smaller files."""
    record = F.col("value")
    parsed = F.array(F.from_csv(record, raw_schema.toDDL(), MULTILINE_OPTIONS))
    fields = F.transform(
        parsed, lambda row: F.array(*(row[name] for name in raw_schema.names))
    )
    # from_csv treats U+FFFF as a record terminator, so fall back to split_csv_fields.
    safe_fields = F.when(
        record.contains("\uffff"), F.array(split_csv_fields(record))
    ).otherwise(fields)
    return F.explode_outer(safe_fields).alias("fields")


@dataclass(frozen=True)
class _Headers:
    """Header metadata for a CSV directory.

    ``by_file`` holds each file's header and column layout, ``shared`` is the layout common to all
    files (if any), and ``width`` is the maximum column count.
    """

    by_file: DataFrame
    shared: Row | None
    width: int

    @classmethod
    def read(cls, spark: SparkSession, path: str, schema: StructType) -> "_Headers":
        """Read each file's header and validate that every non-empty file has one."""
        scan_df = _create_block_scan_session(spark).read.text(path)
        header_lines_df = _read_header_lines(scan_df)
        # Going through an RDD keeps the partitioning in the caller's session and avoids a rescan.
        headers_df = spark.createDataFrame(header_lines_df.rdd, header_lines_df.schema)
        layouts_df = with_header_layout(headers_df, "header", schema)

        layout_expr = f"struct({', '.join(layouts_df.columns[1:])})"
        stats_df = layouts_df.selectExpr(
            "count(*)", "max(width)", f"min({layout_expr})", f"max({layout_expr})"
        )
        header_count, max_width, min_layout, max_layout = stats_df.first()
        if header_count < len(scan_df.inputFiles()):
            non_empty_df = (
                spark.read.format("binaryFile").load(path).filter("length > 0")
            )
            for file in (
                non_empty_df.selectExpr(_FILE_NAME_SQL)
                .join(headers_df, "file_name", "anti")
                .take(1)
            ):
                raise ValueError(f"no header could be read from {file.file_name}")
        return cls(
            layouts_df, min_layout if min_layout == max_layout else None, max_width or 1
        )

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the source file's header and column layout to each row.

        The most common header is inlined as literals, which lets Spark prune unused fields. Only
        files with a different header, if any, need a join.
        """
        layouts_df = self.by_file.drop("file_name")
        layout_counts_df = (
            layouts_df.groupBy(layouts_df.columns).count().orderBy(F.desc("count"))
        )
        most_common_layout = self.shared or layout_counts_df.first()
        if most_common_layout is None:
            return df.join(self.by_file, "file_name")
        default_cols = {
            name: F.lit(most_common_layout[name]) for name in layouts_df.columns
        }
        if self.shared:
            return df.withColumns(default_cols)
        overrides_df = materialize(
            self.by_file.filter(F.col("header") != default_cols["header"])
        )
        resolved_cols = {
            name: F.coalesce(name, value) for name, value in default_cols.items()
        }
        return df.join(overrides_df, "file_name", "left").withColumns(resolved_cols)


def _read_header_lines(scan_df: DataFrame) -> DataFrame:
    """Return each file's first non-blank line, falling back to its first line.

    Requires one block per task. Lines are filtered here because Spark sends a Python task all of
    its input even if the task stops early.
    """
    row_in_task = F.monotonically_increasing_id() % 2**33
    is_blank = F.expr("trim(header) = ''")
    lines_df = scan_df.selectExpr(
        _FILE_NAME_SQL, "_metadata.file_block_start AS block", "value AS header"
    )
    first_or_non_blank_df = lines_df.withColumn("row", row_in_task).filter(
        (F.col("row") == 0) | ~is_blank
    )
    candidates_df = first_or_non_blank_df.withColumn("row", row_in_task).filter(
        "row < 2"
    )
    header = F.min_by("header", F.struct(is_blank, "block", "row"))
    return candidates_df.groupBy("file_name").agg(header.alias("header"))


def _create_block_scan_session(spark: SparkSession) -> SparkSession:
    scan_session = spark.newSession()
    fs_conf = {
        key: value for key, value in spark.conf.getAll.items() if key.startswith("fs.")
    }
    for key, value in (fs_conf | _ONE_TASK_PER_FILE_CONF).items():
        scan_session.conf.set(key, value)
    return scan_session


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV directory with headers, overwriting any existing output."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS, header=True).csv(path)


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType, *, header: bool = True
) -> DataFrame:
    """Read CSV output written by this library. For a streaming sink, read only committed files."""
    reader = spark.read.options(**MULTILINE_OPTIONS, header=header, lineSep="\n")
    return reader.schema(schema).csv(path)
