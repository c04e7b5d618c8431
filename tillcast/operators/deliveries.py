"""Data quality and timeliness metrics for weather sites, the weather provider and the report feed.

Rows are first aggregated to one per source and day, so windows are bounded by the number of days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import all_not_null
from tillcast.functions.coordinates import (
    has_coordinates_in_range,
    is_plausible_position,
)
from tillcast.functions.temperatures import (
    PROMO_THRESHOLD_C,
    is_plausible_temperature,
    promo_cold_drinks,
)
from tillcast.operators.corrections import SITE_DAY_KEY


def weather_site_scorecard(weather: DataFrame) -> DataFrame:
    """Count, per site, the data quality issues that make the report drop or double-count receipts.

    Between a site's first and last reading, a day is missing if it has no plausible temperature
    and conflicting if it has several distinct ones. ``surplus_rows`` counts plausible readings in
    excess of one per day.
    """
    plausible_temperature = F.when(is_plausible_temperature(), F.col("avg_tmpr_c"))
    daily_stats = (
        weather.filter(is_plausible_position() & all_not_null("wthr_date"))
        .groupBy(*SITE_DAY_KEY)
        .agg(
            F.count("*").alias("readings"),
            F.count(plausible_temperature).alias("usable"),
            (F.min(plausible_temperature) < F.max(plausible_temperature)).alias(
                "conflicts"
            ),
        )
    )
    days_in_service = F.datediff(F.max("wthr_date"), F.min("wthr_date")) + 1
    usable_days = F.count_if(F.col("usable") > 0)
    return daily_stats.groupBy("lat", "lng").agg(
        F.min("wthr_date").alias("first_date"),
        F.max("wthr_date").alias("last_date"),
        usable_days.alias("usable_days"),
        (days_in_service - usable_days).alias("missing_days"),
        F.count_if("conflicts").alias("conflicting_days"),
        (F.sum("usable") - usable_days).alias("surplus_rows"),
        (F.sum("readings") - F.sum("usable")).alias("unusable_rows"),
    )


def weather_settling_times(revisions: DataFrame) -> DataFrame:
    """Compute the revision lag distribution, to show when a day's weather and report are final.

    Per country and ``wait_days``, ``site_days`` counts the site days whose last revision was issued
    that many days after the weather date, and ``settled_share`` is their cumulative share.
    """
    last_revisions = (
        revisions.filter(has_coordinates_in_range() & all_not_null("wthr_date"))
        .groupBy(*SITE_DAY_KEY)
        .agg(F.max(F.struct("issued_at", "revision_id", "country")).alias("last"))
    )
    country_window = Window.partitionBy("country")
    cumulative_count = F.sum("site_days").over(country_window.orderBy("wait_days"))
    wait_days = F.datediff("last.issued_at", "wthr_date").alias("wait_days")
    return (
        last_revisions.groupBy("last.country", wait_days)
        .agg(F.count("*").alias("site_days"))
        .withColumn(
            "settled_share", cumulative_count / F.sum("site_days").over(country_window)
        )
    )


def promo_feed_gaps(
    feed: DataFrame, threshold_c: float = PROMO_THRESHOLD_C
) -> DataFrame:
    """Find date gaps in each restaurant's report feed, where no promotion flag was ever set.

    ``likely_promo`` marks gaps with a promotion day on both sides; backfill those first.
    """
    date_window = Window.partitionBy("id").orderBy("date")
    next_date = F.lead("date").over(date_window)
    return (
        feed.filter(all_not_null("id", "date"))
        .groupBy("id", "date")
        .agg(F.bool_or(promo_cold_drinks(threshold_c=threshold_c)).alias("is_hot"))
        .select(
            "id",
            F.date_add("date", 1).alias("gap_start"),
            F.date_sub(next_date, 1).alias("gap_end"),
            (F.datediff(next_date, "date") - 1).alias("missing_days"),
            (F.col("is_hot") & F.lead("is_hot").over(date_window)).alias(
                "likely_promo"
            ),
        )
        .filter("missing_days > 0")
    )
