"""Reconcile and repair the restaurant directory, using receipts as a secondary source."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import all_not_null
from tillcast.functions.coordinates import is_plausible_position
from tillcast.operators.preparation import with_receipt_date
from tillcast.operators.ranks import MEDIAN, exact_quantiles
from tillcast.schemas import CITY_COLUMNS

# Limits the buckets used for coordinate medians to a few tens of metres wide.
_COORDINATE_RESOLUTION = 500_000


def _most_frequent(
    df: DataFrame, keys: list[str], value_cols: list[str], output_col: str
) -> DataFrame:
    """Return the mode of ``value_cols`` per group as a struct, breaking ties by smallest value."""
    mode = F.min_by(F.struct(*value_cols), F.struct(-F.col("count"), *value_cols))
    return (
        df.groupBy(*keys, *value_cols)
        .count()
        .groupBy(*keys)
        .agg(mode.alias(output_col))
    )


def _count_rows_by_side(columns: list[str], **sides: DataFrame) -> DataFrame:
    """Count each combination of ``columns`` in two DataFrames. Unlike in a join, nulls match."""
    left_df, right_df = (
        df.select(*columns, F.lit(name).alias("side")) for name, df in sides.items()
    )
    counts = [F.count_if(F.col("side") == name).alias(name) for name in sides]
    return left_df.union(right_df).groupBy(*columns).agg(*counts)


def restaurant_resend_diff(restaurants: DataFrame, resends: DataFrame) -> DataFrame:
    """Report which restaurants would be added, removed or changed by loading resent city lists."""
    city_cols = list(CITY_COLUMNS)
    compare_cols = [
        "franchise_id",
        "franchise_name",
        "restaurant_franchise_id",
        "lat",
        "lng",
    ]
    in_scope = restaurants.join(
        resends.select(*city_cols).distinct(), city_cols, "semi"
    )
    return (
        _count_rows_by_side(
            [*city_cols, "id", *compare_cols], old=in_scope, new=resends
        )
        .filter(all_not_null(*city_cols, "id"))
        .groupBy(*city_cols, "id")
        .agg(
            F.expr("count_if(old > 0) AS old_variants"),
            F.expr("count_if(new > 0) AS new_variants"),
            F.when(F.max("old") == 0, "added")
            .when(F.max("new") == 0, "removed")
            .when(F.expr("every(old > 0 AND new > 0)"), "unchanged")
            .otherwise("changed")
            .alias("status"),
        )
    )


def directory_reconciliation(restaurants: DataFrame, receipts: DataFrame) -> DataFrame:
    """Check whether the attributes on each restaurant's receipts match one of its listings."""
    compare_cols = ["id", "franchise_id", "country", "city", "lat", "lng"]
    status = (
        F.when(F.col("listings") == 0, "unlisted")
        .when(F.col("receipt_rows") == 0, "no_receipts")
        .when(F.col("mismatched_rows") > 0, "mismatch")
        .otherwise("consistent")
    )
    return (
        _count_rows_by_side(compare_cols, listed=restaurants, printed=receipts)
        .filter(all_not_null("id"))
        .groupBy("id")
        .agg(
            F.sum("listed").alias("listings"),
            F.sum("printed").alias("receipt_rows"),
            F.expr("sum(if(listed = 0, printed, 0)) AS mismatched_rows"),
        )
        .withColumn("status", status)
    )


def city_spelling_repairs(restaurants: DataFrame) -> DataFrame:
    """Map each city's variant spellings to its most frequent one, with their ``listings`` counts.

    Spellings refer to the same city if they differ only in case and leading or trailing spaces.
    Each variant gets its own partition in the area weather table, so reads and resends of the
    city miss it.
    """
    city_cols = list(CITY_COLUMNS)
    normalized_key = F.struct(
        *(F.lower(F.trim(name)).alias(name) for name in city_cols)
    )
    listings = restaurants.filter(all_not_null(*city_cols)).withColumn(
        "folded", normalized_key
    )
    return (
        listings.groupBy("folded", *city_cols)
        .count()
        .join(_most_frequent(listings, ["folded"], city_cols, "usual"), "folded")
        .filter(F.struct(*city_cols) != F.col("usual"))
        .selectExpr(
            *city_cols,
            "count AS listings",
            "usual.country AS usual_country",
            "usual.city AS usual_city",
        )
    )


def restaurant_history(receipts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each restaurant's franchise and coordinates.

    Each day uses the most frequent values on its receipts, so a single bad receipt does not
    create a new version.
    """
    complete_receipts = receipts.filter(all_not_null("id", "franchise_id", "date_time"))
    valid_receipts = with_receipt_date(
        complete_receipts.filter(is_plausible_position())
    )
    daily_states = _most_frequent(
        valid_receipts, ["id", "date"], ["franchise_id", "lat", "lng"], "state"
    )
    date_window = Window.partitionBy("id").orderBy("date")
    return (
        daily_states.withColumn("previous", F.lag("state").over(date_window))
        .filter("NOT state <=> previous")
        .select(
            "id",
            F.row_number().over(date_window).alias("version_no"),
            "state.*",
            F.col("date").alias("valid_from"),
            F.lead("date").over(date_window).alias("valid_to"),
        )
    )


def restaurant_coordinate_repair(
    restaurants: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Impute missing or implausible listing coordinates and record their ``source``.

    Prefers the listing's own coordinates, then the mode of its receipts, then its city's median.
    """
    city_cols = list(CITY_COLUMNS)
    valid_receipts = receipts.filter(all_not_null("id") & is_plausible_position())
    receipt_coordinates = _most_frequent(
        valid_receipts, ["id"], ["lat", "lng"], "printed"
    )
    has_valid_position = F.coalesce(is_plausible_position(), F.lit(False))
    source = (
        F.when(F.isnotnull("printed"), "receipts")
        .when(F.isnotnull("middle"), "city")
        .otherwise("none")
    )
    repaired_listings = (
        restaurants.filter(~has_valid_position)
        .join(receipt_coordinates, "id", "left")
        .join(_median_city_coordinates(restaurants), city_cols, "left")
        .withColumn("position", F.coalesce("printed", "middle"))
        .select("id", *city_cols, "position.*", source.alias("source"))
    )
    valid_listings = restaurants.filter(has_valid_position).select(
        "id", *city_cols, "lat", "lng"
    )
    return valid_listings.withColumn("source", F.lit("listed")).unionByName(
        repaired_listings
    )


def _median_city_coordinates(restaurants: DataFrame) -> DataFrame:
    """Return the median latitude and longitude of each city's valid listings as ``middle``."""
    axes = ["lat", "lng"]
    valid_listings = restaurants.filter(
        all_not_null(*CITY_COLUMNS) & is_plausible_position()
    )
    medians = exact_quantiles(
        valid_listings.unpivot(CITY_COLUMNS, axes, "axis", "degrees"),
        [*CITY_COLUMNS, "axis"],
        "degrees",
        {"median": MEDIAN},
        resolution=_COORDINATE_RESOLUTION,
    )
    pivot_exprs = [
        F.expr(f"max(median) FILTER (WHERE axis = '{axis}') AS {axis}") for axis in axes
    ]
    return medians.groupBy(*CITY_COLUMNS).agg(F.struct(*pivot_exprs).alias("middle"))
