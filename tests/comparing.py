"""Helpers for comparing results regardless of row order and inspecting plans and output files."""

import contextlib
import io
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, with a float tolerance for summation order."""
    assert _get_column_types(actual) == _get_column_types(expected)
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-11, atol=2e-9
    )


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_table(actual.toArrow(), run_duckdb_sql(sql, data_dir))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, including AQE changes if an action has run."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def list_data_files(directory: Path, pattern: str = "**") -> set[Path]:
    """Return the Spark part files in matching subdirectories. Each write uses new file names."""
    return set(directory.glob(f"{pattern}/part-*"))


@contextlib.contextmanager
def unreadable(files: set[Path]):
    """Temporarily corrupt files so that a job fails if it reads any of them."""
    assert files
    original_contents = {file: file.read_bytes() for file in files}
    for file in files:
        file.write_text("made unreadable for the test")
    yield
    for file, content in original_contents.items():
        assert file.exists()
        file.write_bytes(content)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    pdf = table.to_pandas(date_as_object=False)
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    # pandas converts null to NaN, so add an indicator column to distinguish them.
    for name in float_cols:
        pdf[f"{name} is null"] = table[name].is_null().to_numpy()
    sort_cols = [*(name for name in pdf.columns if name not in float_cols), *float_cols]
    pdf = pdf.sort_values(
        sort_cols, key=lambda c: c.round(6) if c.name in float_cols else c
    )
    return pdf.reset_index(drop=True)
