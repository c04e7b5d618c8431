"""Dataset schemas. Types are declared explicitly and never inferred from data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


_IDENTITY = _build_schema(
    id=StringType(),
    franchise_id=StringType(),
    franchise_name=StringType(),
    restaurant_franchise_id=StringType(),
    country=StringType(),
    city=StringType(),
)

# String columns that identify the restaurant in a listing, receipt or report row.
IDENTITY_COLUMNS = tuple(_IDENTITY.names)

# City names are not unique across countries, so a city needs a composite key.
CITY_COLUMNS = ("country", "city")

RESTAURANTS = _build_schema(*_IDENTITY, lat=DoubleType(), lng=DoubleType())

# Tills record wall-clock time. TimestampNTZ keeps the sale date independent of session time zone.
RECEIPTS = _build_schema(
    *RESTAURANTS,
    receipt_id=StringType(),
    date_time=TimestampNTZType(),
    total_cost=DoubleType(),
    discount=DoubleType(),
)

WEATHER = _build_schema(
    lng=DoubleType(),
    lat=DoubleType(),
    avg_tmpr_c=DoubleType(),
    wthr_date=DateType(),
    city=StringType(),
    country=StringType(),
)

LATE_RECEIPTS = _build_schema(StructField("arrival_no", LongType()), *RECEIPTS)

WEATHER_REVISIONS = _build_schema(
    *_build_schema(
        revision_id=LongType(), issued_at=TimestampNTZType(), withdrawn=BooleanType()
    ),
    *WEATHER,
)

CSV_LINES = _build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)

# Output of the geohash job: one row per restaurant and weather reading in its area.
AREA_WEATHER = _build_schema(
    *RESTAURANTS, geohash=StringType(), avg_tmpr_c=DoubleType(), wthr_date=DateType()
)

# Output of the batch job. The promotion stream reads it by position, so column order matters.
REPORT = _build_schema(
    *RESTAURANTS,
    date=DateType(),
    avg_tmpr_c=DoubleType(),
    erroneous_orders_data=LongType(),
    tiny_orders=LongType(),
    small_orders=LongType(),
    medium_orders=LongType(),
    large_orders=LongType(),
    most_popular_order_type=StringType(),
)

# Input of the promotion stream: a report row, optionally followed by one receipt's details.
REPORT_FEED = _build_schema(
    *REPORT,
    receipt_id=StringType(),
    total_cost=DoubleType(),
    discount=DoubleType(),
    real_total_cost=DoubleType(),
    items_count=IntegerType(),
    order_size=StringType(),
)

PROMO_FEED = _build_schema(*REPORT_FEED, promo_cold_drinks=BooleanType())

REJECTED_FEED = _build_schema(*REPORT_FEED, status=StringType())

NUMBERED_PROMO_FEED = _build_schema(*PROMO_FEED, run_no=IntegerType())

MONTHLY_PROMO_FEED = _build_schema(*PROMO_FEED, month_start=DateType())

CURRENT_RECEIPTS = _build_schema(
    *RECEIPTS, arrival_no=LongType(), origin=StringType(), first_week=DateType()
)

SITE_TEMPERATURES = _build_schema(
    lat=DoubleType(),
    lng=DoubleType(),
    wthr_date=DateType(),
    avg_tmpr_c=DoubleType(),
    revision_id=LongType(),
    issued_at=TimestampNTZType(),
    withdrawn=BooleanType(),
    week=DateType(),
)
