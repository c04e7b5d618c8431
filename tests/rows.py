"""Factories for small test inputs, with default values that each test can override."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillcast.sources.tables import TABLE_SCHEMAS

NAN = float("nan")
INF = float("inf")
DAY = date(2022, 7, 1)
NOON = datetime(2022, 7, 1, 12)


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def offset_from_noon(offset: int = 0, **timedelta_kwargs: float) -> datetime:
    return NOON + timedelta(days=offset, **timedelta_kwargs)


def make_restaurant(**overrides) -> dict:
    return {
        "id": "1",
        "franchise_id": "10",
        "franchise_name": "Corner Diner",
        "restaurant_franchise_id": "007",
        "country": "XA",
        "city": "Northport",
        "lat": 10.0,
        "lng": 20.0,
        **overrides,
    }


def make_receipt(**overrides) -> dict:
    defaults = {
        "receipt_id": "a1",
        "date_time": NOON,
        "total_cost": 25.0,
        "discount": 0.0,
    }
    return make_restaurant(**{**defaults, **overrides})


def make_weather_reading(**overrides) -> dict:
    location = {"lng": 20.0, "lat": 10.0, "city": "Northport", "country": "XA"}
    return {**location, "avg_tmpr_c": 20.0, "wthr_date": DAY, **overrides}


def make_weather_revision(revision_id: int, **overrides) -> dict:
    defaults = {
        "revision_id": revision_id,
        "issued_at": offset_from_noon(5),
        "withdrawn": False,
    }
    return make_weather_reading(**{**defaults, **overrides})


def make_report_row(**overrides) -> dict:
    defaults = {
        "date": DAY,
        "avg_tmpr_c": 20.0,
        "erroneous_orders_data": 0,
        "tiny_orders": 1,
        "small_orders": 2,
        "medium_orders": 0,
        "large_orders": 0,
        "most_popular_order_type": "Small",
    }
    return make_restaurant(**{**defaults, **overrides})


def make_file_lines(file_name: str, *lines: str) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def create_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        pq.write_table(create_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def write_stream_input(input_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Add one Parquet file to a streaming source directory."""
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(table_name, rows),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )
