"""Ingestion jobs that separate valid input records from invalid ones."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.preparation import drop_missing_coordinates
from tillcast.operators.quality import check_receipt_lines
from tillcast.schemas import RECEIPTS
from tillcast.sources.scratch import materialize


def write_rows_with_coordinates(sources: Mapping[str, DataFrame], output: str) -> None:
    """Write the rows of each source that have both coordinates to ``output/<source>``."""
    for name, df in sources.items():
        drop_missing_coordinates(df).write.parquet(f"{output}/{name}")


def ingest_receipt_lines(
    lines: DataFrame, accepted_path: str, quarantine_path: str
) -> None:
    """Write valid lines as typed receipts and quarantine the rest with raw text and a reason."""
    rejected_text = F.when(F.isnotnull("reason"), F.col("line_text"))
    checked = materialize(
        check_receipt_lines(lines).withColumn("line_text", rejected_text)
    )
    checked.filter("reason IS NULL").select(*RECEIPTS.names).write.parquet(
        accepted_path
    )
    rejected = checked.filter("reason IS NOT NULL")
    rejected.select("file_name", "line_no", "reason", "line_text").write.parquet(
        quarantine_path
    )
