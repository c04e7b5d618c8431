"""Parse raw text into typed values. Malformed values become null instead of raising errors."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tillcast.functions import ColumnOrName, as_column

_NUMBER_PATTERN = (
    r"^ *[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|Infinity) *$"
)
_DATETIME_PATTERN = (
    r"^ *[+-]?\d{4,6}-\d\d-\d\d"
    r"(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d:?\d\d)?)? *$"
)

# Spark's casts alone are too lenient for these types: "77F" would be 77.0 and "7500" a date.
_PATTERNS_BY_TYPE = {
    DoubleType(): _NUMBER_PATTERN,
    DateType(): _DATETIME_PATTERN,
    TimestampNTZType(): _DATETIME_PATTERN,
}

# Match a field and its leading comma. Possessive quantifiers avoid stack overflow on long fields.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = rf",({_QUOTED_FIELD_PATTERN}(?=,|\z)|[^,]*+)"


def typed_value_sql(raw_expr: str, data_type: DataType) -> str:
    """Build SQL that casts a string to ``data_type``.

    Empty strings become null, and time zone suffixes are ignored.
    """
    if data_type == StringType():
        return f"nullif({raw_expr}, '')"
    cast_expr = f"try_cast({raw_expr} AS {data_type.simpleString()})"
    return (
        f"if({raw_expr} RLIKE r'{_PATTERNS_BY_TYPE[data_type]}', {cast_expr}, NULL)"
        if data_type in _PATTERNS_BY_TYPE
        else cast_expr
    )


def typed_columns_sql(raw_exprs: Mapping[str, str], schema: StructType) -> list[str]:
    """Build a select list that casts ``raw_exprs`` to ``schema``, with string columns first.

    Columns missing from ``raw_exprs`` are null. Other types are parsed in a generator, because
    Spark would inline a plain expression into every downstream filter and parse values repeatedly.
    """
    string_exprs, parsed_exprs = [], []
    for field in schema:
        expr = typed_value_sql(
            raw_exprs.get(field.name, "string(NULL)"), field.dataType
        )
        (string_exprs if field.dataType == StringType() else parsed_exprs).append(
            f"{expr} AS `{field.name}`"
        )
    return (
        [*string_exprs, f"inline_outer(array(struct({', '.join(parsed_exprs)})))"]
        if parsed_exprs
        else string_exprs
    )


def split_csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV line with any number of fields into an array of unquoted values."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    line = as_column(line)
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN))
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def split_csv_fields_once(line: ColumnOrName) -> Column:
    """Wrap :func:`split_csv_fields` in a single-row generator so it is evaluated only once.

    A plain column would be inlined and re-evaluated in every downstream filter on a parsed value.
    """
    return F.explode_outer(F.array(split_csv_fields(line)))


def parse_header_names(line: ColumnOrName) -> Column:
    """Parse a header line into trimmed, lowercase column names."""
    line_without_bom = F.ltrim(line, F.lit("\ufeff"))
    return F.transform(
        split_csv_fields(line_without_bom), lambda name: F.lower(F.trim(name))
    )
