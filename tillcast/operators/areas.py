"""Geohash-based joins, indexes and aggregations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.coordinates import has_coordinates_in_range
from tillcast.functions.dates import REPORT_YEAR, in_year
from tillcast.functions.geohash import AREA_CHARS
from tillcast.functions.sphere import chord_distance, chord_to_arc_metres, to_cartesian
from tillcast.operators.preparation import (
    drop_missing_coordinates,
    empty_text_as_null,
    with_geohash_key,
    filter_sales,
)
from tillcast.operators.salting import salted_join
from tillcast.schemas import AREA_WEATHER, CITY_COLUMNS, RESTAURANTS
from tillcast.sources.scratch import materialize

# File systems limit names to 255 bytes, and Spark's path escaping can triple the length.
_MAX_FOLDER_BYTES = 80
_RESERVED_FOLDER_PATTERN = r"^sha256-|^__HIVE_DEFAULT_PARTITION__$|\._COPYING_$|\x00"


def area_weather(
    restaurants: DataFrame, weather: DataFrame, precision: int = AREA_CHARS
) -> DataFrame:
    """Left join restaurants that have coordinates to all weather readings in the same geohash."""
    listings = empty_text_as_null(restaurants.select(*RESTAURANTS.names))
    return _join_area_readings(listings, weather, precision).select(*AREA_WEATHER.names)


def area_weather_by_city(
    restaurants: DataFrame, weather: DataFrame, precision: int = AREA_CHARS
) -> DataFrame:
    """Return :func:`area_weather` with sanitized partition values, sorted for writing by city."""
    listings = sanitize_partition_values(
        empty_text_as_null(restaurants.select(*RESTAURANTS.names))
    )
    return _join_area_readings(listings, weather, precision, sorted_by=CITY_COLUMNS)


def sanitize_partition_values(df: DataFrame) -> DataFrame:
    """Make ``country`` and ``city`` safe to use as partition directory names.

    Values that are too long for the file system or reserved by Spark are replaced with their
    hash, and the original is kept in ``exact_country`` or ``exact_city``. Nulls become empty
    strings, which a partitioned write stores as null.
    """
    for column in CITY_COLUMNS:
        value = F.col(column)
        needs_hash = (F.octet_length(value) > _MAX_FOLDER_BYTES) | value.rlike(
            _RESERVED_FOLDER_PATTERN
        )
        sanitized = F.when(
            needs_hash, F.concat(F.lit("sha256-"), F.sha2(value, 256))
        ).otherwise(value)
        original = F.when(needs_hash, value)
        df = df.withColumns(
            {column: F.coalesce(sanitized, F.lit("")), f"exact_{column}": original}
        )
    return df


def _join_area_readings(
    listings: DataFrame,
    weather: DataFrame,
    precision: int,
    sorted_by: Sequence[str] = (),
) -> DataFrame:
    # The salted join reads both sides twice, so materialize them to parse the inputs only once.
    # Readings in geohashes with no restaurant are filtered out first.
    geohashed_listings = materialize(with_geohash_key(listings, precision))
    readings = with_geohash_key(weather, precision).select(
        "geohash", "avg_tmpr_c", "wthr_date"
    )
    matched_readings = materialize(
        readings.join(
            geohashed_listings.select("geohash").distinct(), "geohash", "semi"
        )
    )
    return salted_join(
        geohashed_listings, matched_readings, ["geohash"], "left", sorted_by=sorted_by
    )


def area_weather_summary(area_weather_df: DataFrame) -> DataFrame:
    """Return the row count and latest weather date per restaurant in the area weather table."""
    return area_weather_df.groupBy("country", "city", "id", "geohash").agg(
        F.count("*").alias("stored_rows"), F.max("wthr_date").alias("last_wthr_date")
    )


def _explode_geohash_prefixes(df: DataFrame, precisions: Sequence[int]) -> DataFrame:
    """Emit each row once per precision (``chars``), with ``geohash`` truncated to that length."""
    exploded = df.withColumn("chars", F.explode(F.lit(list(precisions))))
    return exploded.withColumn("geohash", F.left("geohash", "chars"))


def weather_geohash_levels(
    weather: DataFrame, precisions: Sequence[int] = range(1, 13)
) -> DataFrame:
    """Build an index of reading counts and date ranges per geohash at each precision."""
    site_stats = (
        drop_missing_coordinates(weather)
        .groupBy("lat", "lng")
        .agg(
            F.count("*").alias("readings"),
            F.min("wthr_date").alias("first_date"),
            F.max("wthr_date").alias("last_date"),
        )
    )
    return (
        _explode_geohash_prefixes(
            with_geohash_key(site_stats, max(precisions)), precisions
        )
        .groupBy("chars", "geohash")
        .agg(
            F.sum("readings").alias("readings"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def geohash_precision_tradeoff(
    restaurants: DataFrame, weather: DataFrame, precisions: Sequence[int] = (3, 4, 5)
) -> DataFrame:
    """Compare restaurant-weather match counts, join size and distances across geohash precisions.

    Rows with identical coordinates are aggregated into one weighted row. Only the distance
    metrics need a pairwise join. Each distance is computed once, at the coarsest precision, and
    counts towards every precision at which the restaurant and weather site share a geohash.
    """

    def count_by_location(df: DataFrame, side: str) -> DataFrame:
        counts = with_geohash_key(
            df.filter(has_coordinates_in_range()).groupBy("lat", "lng").count(),
            max(precisions),
        )
        weight = F.col("count").alias(f"{side}_rows")
        return materialize(counts.select("geohash", to_cartesian().alias(side), weight))

    def with_geohash_prefixes(df: DataFrame, side: str) -> DataFrame:
        prefixes = {
            f"{side}_{precision}": F.left("geohash", F.lit(precision))
            for precision in precisions
        }
        return df.withColumns(
            {**prefixes, "geohash": prefixes[f"{side}_{min(precisions)}"]}
        )

    def build_distance_stats_sql(precision: int) -> str:
        same_geohash_filter = f"FILTER (WHERE place_{precision} = site_{precision})"
        return (
            f"struct({precision} AS chars,"
            f" sum(weight * distance_m) {same_geohash_filter} / sum(weight) {same_geohash_filter} AS mean_distance_m,"
            f" max(distance_m) {same_geohash_filter} AS max_distance_m)"
        )

    restaurant_locations = count_by_location(restaurants, "place")
    sites = count_by_location(weather, "site")
    match_counts = (
        _explode_geohash_prefixes(
            restaurant_locations.unionByName(sites, allowMissingColumns=True),
            precisions,
        )
        .groupBy("chars", "geohash")
        .agg(
            F.sum("place_rows").alias("place_rows"),
            F.sum("site_rows").alias("site_rows"),
        )
        .groupBy("chars")
        .agg(
            F.expr(
                "sum(place_rows) FILTER (WHERE site_rows > 0) AS matched_restaurants"
            ),
            F.expr(
                "sum(place_rows) FILTER (WHERE site_rows IS NULL) AS unmatched_restaurants"
            ),
            F.expr("sum(place_rows * site_rows) AS pairs"),
        )
    )
    distance_stats = (
        salted_join(
            with_geohash_prefixes(restaurant_locations, "place"),
            with_geohash_prefixes(sites, "site"),
            ["geohash"],
        )
        .withColumn("distance_m", chord_to_arc_metres(chord_distance("place", "site")))
        .withColumn("weight", F.expr("double(place_rows) * site_rows"))
        .selectExpr(
            f"inline(array({', '.join(map(build_distance_stats_sql, precisions))}))"
        )
    )
    all_precisions = restaurants.sparkSession.tvf.explode(F.lit(list(precisions))).toDF(
        "chars"
    )
    return (
        all_precisions.join(match_counts, "chars", "left")
        .fillna(0)
        .join(distance_stats, "chars", "left")
    )


def geohash_revenue_tiles(
    receipts: DataFrame,
    year: int = REPORT_YEAR,
    precisions: Sequence[int] = range(2, 7),
) -> DataFrame:
    """Aggregate a year's sales into map tiles at each precision, with each tile's top franchise.

    Sales are aggregated once at the finest precision, then rolled up to the coarser tiles.
    """
    totals = [
        F.sum("sale_count").alias("sale_count"),
        F.sum("revenue").alias("revenue"),
    ]
    valid_sales = filter_sales(
        receipts.filter(in_year("date_time", year) & has_coordinates_in_range())
    )
    base_totals = (
        with_geohash_key(valid_sales, max(precisions))
        .groupBy("geohash", "id", "franchise_id")
        .agg(F.count("*").alias("sale_count"), F.sum("revenue").alias("revenue"))
    )
    tile_keys = ("chars", "geohash")
    # Grouping sets compute each tile's per-franchise and per-restaurant subtotals in one pass.
    subtotals = (
        _explode_geohash_prefixes(base_totals, precisions)
        .groupingSets(
            [(*tile_keys, "franchise_id"), (*tile_keys, "id")],
            *tile_keys,
            "franchise_id",
            "id",
        )
        .agg(*totals, (F.grouping("id") == 1).alias("is_chain"))
    )
    return subtotals.groupBy(*tile_keys).agg(
        F.expr("sum(sale_count) FILTER (WHERE is_chain) AS sale_count"),
        F.expr("sum(revenue) FILTER (WHERE is_chain) AS revenue"),
        F.count("id").alias("restaurant_count"),
        F.expr(
            "min_by(franchise_id, struct(-sale_count, franchise_id))"
            " FILTER (WHERE franchise_id IS NOT NULL) AS top_franchise_id"
        ),
    )
