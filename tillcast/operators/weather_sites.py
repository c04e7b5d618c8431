"""Spatial matching of restaurants to weather sites by actual distance rather than grid cell."""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillcast.functions import all_not_null
from tillcast.functions.coordinates import has_coordinates_in_range
from tillcast.functions.dates import REPORT_YEAR, in_year
from tillcast.operators.nested_boxes import BOX_CAPACITY, NestedBoxes
from tillcast.operators.preparation import (
    CELL_KEY,
    CELL_DAY_KEY,
    cell_position,
    cell_temperatures,
    filter_receipts_by_year,
    receipts_per_cell_day,
    filter_valid_readings,
)
from tillcast.operators.proximity import join_within_radius
from tillcast.sources.scratch import RollingCheckpoint, materialize
from tillcast.sources.tables import literal_table

# Clamp distances to this minimum so that a very close site does not dominate the weighted average.
MIN_WEIGHTED_DISTANCE_M = 100


def nearest_weather_sites(
    restaurants: DataFrame,
    weather: DataFrame,
    k: int = 3,
    radius_m: int = 50_000,
    box_capacity: int = BOX_CAPACITY,
) -> DataFrame:
    """Return the ``k`` nearest weather sites for each restaurant.

    A restaurant with no site in range gets a single row with ``site_rank`` 0.
    """
    location_cols = ["id", "lat", "lng"]
    locations = (
        restaurants.filter(all_not_null("id") & has_coordinates_in_range())
        .select(*location_cols)
        .distinct()
    )
    sites = weather.filter(has_coordinates_in_range()).selectExpr(
        "lat AS other_lat", "lng AS other_lng"
    )
    index = NestedBoxes.build(
        materialize(sites.distinct()), radius_m, capacity=box_capacity
    )

    candidate_boxes = index.nearest(
        locations.select("lat", "lng").distinct(), enough=F.col("size") >= k
    )
    rank_window = Window.partitionBy("lat", "lng").orderBy(
        "distance_m", "other_lat", "other_lng"
    )
    nearest_sites = (
        index.pairs(candidate_boxes, index.members)
        .withColumn("site_rank", F.row_number().over(rank_window))
        .filter(F.col("site_rank") <= k)
    )
    return locations.join(nearest_sites, ["lat", "lng"], "left").selectExpr(
        *location_cols,
        "coalesce(site_rank, 0) AS site_rank",
        "other_lat AS site_lat",
        "other_lng AS site_lng",
        "distance_m",
    )


def distance_weighted_temperature(
    receipts: DataFrame,
    weather: DataFrame,
    year: int = REPORT_YEAR,
    radius_m: int = 25_000,
) -> DataFrame:
    """Estimate each trading day's temperature by inverse distance weighting (power 2).

    All sites in range contribute, and restaurants with the same coordinates share one estimate.
    Each location and site stores its days in an array, so the spatial join and distance
    calculation run once per pair for the whole year.
    """
    location_day_key = ["lat", "lng", "date"]
    trading_days = (
        filter_receipts_by_year(receipts, year)
        .filter(all_not_null("id") & has_coordinates_in_range())
        .select("id", *location_day_key)
        .distinct()
    )
    trading_days = materialize(trading_days)
    site_days = (
        filter_valid_readings(weather.filter(in_year("wthr_date", year)))
        .groupBy(
            F.col("lat").alias("other_lat"), F.col("lng").alias("other_lng"), "date"
        )
        .agg(F.max("avg_tmpr_c").alias("avg_tmpr_c"))
    )
    temperature_by_day = F.map_from_entries(
        F.collect_list(F.struct(F.dayofyear("date"), "avg_tmpr_c"))
    )
    sites = (
        site_days.groupBy("other_lat", "other_lng")
        .agg(temperature_by_day.alias("by_day"))
        .withColumn("by_day", F.expr("transform(sequence(0, 366), day -> by_day[day])"))
    )
    locations = trading_days.groupBy("lat", "lng").agg(
        F.collect_set("date").alias("dates")
    )
    estimates = (
        join_within_radius(materialize(locations), materialize(sites), radius_m)
        .withColumn(
            "weight", 1 / F.greatest("distance_m", F.lit(MIN_WEIGHTED_DISTANCE_M)) ** 2
        )
        .withColumn("date", F.explode("dates"))
        .withColumn("avg_tmpr_c", F.expr("by_day[dayofyear(date)]"))
        .filter("avg_tmpr_c IS NOT NULL")
        .groupBy(*location_day_key)
        .agg(
            F.count("*").alias("sites"),
            F.expr(
                "round(sum(weight * avg_tmpr_c) / sum(weight), 9) AS estimated_tmpr_c"
            ),
        )
    )
    return trading_days.join(estimates, location_day_key, "left").selectExpr(
        "id", *location_day_key, "coalesce(sites, 0) AS sites", "estimated_tmpr_c"
    )


def weather_site_plan(
    receipts: DataFrame,
    weather: DataFrame,
    year: int = REPORT_YEAR,
    num_sites: int = 10,
    radius_m: int = 25_000,
) -> DataFrame:
    """Greedily choose cells for new sites to cover the most receipts that lack weather data.

    The result matches sequential greedy maximum coverage but takes far fewer passes. Each uncovered
    cell is assigned to the best candidate in range. A candidate that is assigned all of its cells
    cannot lose any to an earlier selection, so all such candidates are finalised in the same pass.
    """
    uncovered = materialize(
        receipts_per_cell_day(receipts.filter(in_year("date_time", year)))
        .join(
            cell_temperatures(weather.filter(in_year("wthr_date", year))),
            list(CELL_DAY_KEY),
            "anti",
        )
        .groupBy(*CELL_KEY)
        .agg(F.sum("receipt_rows").alias("receipt_rows"))
        .select(*cell_position(), "receipt_rows")
    )
    with RollingCheckpoint() as score_checkpoint, RollingCheckpoint() as assignment_checkpoint:
        selected = _select_sites(
            uncovered, num_sites, radius_m, score_checkpoint, assignment_checkpoint
        )
    plan = [
        {
            "pick_no": rank,
            "lat": site.lat,
            "lng": site.lng,
            "newly_served": -site.minus_gain,
        }
        for rank, site in enumerate(selected, start=1)
    ]
    schema = "pick_no int, lat double, lng double, newly_served bigint"
    return literal_table(receipts.sparkSession, plan, schema)


def _select_sites(
    uncovered: DataFrame,
    num_sites: int,
    radius_m: int,
    score_checkpoint: RollingCheckpoint,
    assignment_checkpoint: RollingCheckpoint,
) -> list[Row]:
    """Return the selected candidates, best first. The checkpoints retain only the latest pass."""
    candidates = uncovered.select("lat", "lng")
    selected: list[Row] = []
    beats_cutoff = F.lit(True)
    for _ in range(num_sites):
        scores = score_checkpoint.store(
            _score_candidates(candidates, uncovered, radius_m).filter(beats_cutoff)
        )
        if scores.isEmpty():
            break
        scored_sites = scores.selectExpr(
            "bid", "bid.lat AS other_lat", "bid.lng AS other_lng"
        )
        assignments = assignment_checkpoint.store(
            join_within_radius(uncovered, scored_sites, radius_m)
            .groupBy(*uncovered.columns)
            .agg(F.min("bid").alias("bid"))
        )
        assigned_totals = assignments.groupBy("bid").agg(
            F.sum("receipt_rows").alias("votes")
        )
        finalised = (
            assigned_totals.filter("votes = -bid.minus_gain")
            .orderBy("bid")
            .take(num_sites)
        )
        selected = sorted(selected + [row.bid for row in finalised])[:num_sites]
        if len(selected) == num_sites:
            beats_cutoff = F.col("bid") < _candidate_literal(selected[-1])
        is_unselected = ~F.col("bid").isin(*map(_candidate_literal, selected))
        uncovered = assignments.filter(is_unselected).drop("bid")
        candidates = scores.filter(is_unselected & beats_cutoff).select(
            "bid.lat", "bid.lng"
        )
    return selected


def _score_candidates(
    candidates: DataFrame, uncovered: DataFrame, radius_m: int
) -> DataFrame:
    """Score each candidate as a ``bid`` struct (negated gain, lat, lng); the best sorts first."""
    cells = uncovered.withColumnsRenamed({"lat": "other_lat", "lng": "other_lng"})
    return (
        join_within_radius(candidates, cells, radius_m)
        .groupBy("lat", "lng")
        .agg(F.expr("struct(-sum(receipt_rows) AS minus_gain, lat, lng) AS bid"))
        .select("bid")
    )


def _candidate_literal(bid: Row) -> Column:
    return F.struct(
        F.lit(bid.minus_gain).cast("bigint").alias("minus_gain"),
        F.lit(bid.lat).alias("lat"),
        F.lit(bid.lng).alias("lng"),
    )
