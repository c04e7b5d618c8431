"""Query discovery and reference SQL loading."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillcast.plans import (
    areas,
    directory,
    intake,
    predictions,
    promotion,
    report,
    sales,
    sql_functions,
    steps,
    weather,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    areas,
    directory,
    intake,
    predictions,
    promotion,
    report,
    sales,
    sql_functions,
    steps,
    weather,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_query_sql(query: Query) -> str | None:
    """Return a query's reference SQL as one DuckDB statement, or None if it has no SQL file."""
    query_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not query_path.exists():
        return None
    shared_path = Path(__file__).parent / "sql" / "shared_definitions.sql"
    return f"{shared_path.read_text('utf-8')}SELECT * FROM (\n{query_path.read_text('utf-8')})"
