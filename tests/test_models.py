"""Tests for the models on holdout data and on synthetic data with known ground truth."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.rows import (
    NAN,
    create_df,
    offset_from_noon,
    make_weather_reading,
    make_receipt,
)
from tillcast.models.orders_forecast import daily_orders_forecast
from tillcast.models.promo_effect import promo_causal_effect
from tillcast.models.promo_forecast import next_day_promo_forecast
from tillcast.models.segments import SHARE_COLUMN, restaurant_segments
from tillcast.models.size_classifier import order_size_predictions
from tillcast.models.suspicion import suspicious_receipt_scores
from tillcast.models.trading_days import trading_days
from tillcast.models.trial_controls import promo_trial_controls
from tillcast.operators.preparation import with_order_size
from tillcast.sources.tables import read_table, read_tables


@pytest.fixture
def receipts(spark, sample_dir):
    return read_table(spark, sample_dir, "receipts")


@pytest.fixture
def weather(spark, sample_dir):
    return read_table(spark, sample_dir, "weather")


def test_orders_forecast_beats_seasonal_naive_baseline(receipts, weather):
    forecast = daily_orders_forecast(receipts, weather).toPandas()
    last_week = receipts.where(
        "to_date(date_time) BETWEEN '2022-12-25' AND '2022-12-31'"
    )
    daily_counts = receipts.groupBy("id", F.to_date("date_time")).count()
    orders = {
        (restaurant_id, day): count
        for restaurant_id, day, count in daily_counts.collect()
    }

    assert len(forecast) == 14 * last_week.select("id").dropna().distinct().count()
    for row in forecast.itertuples():
        baseline_date = row.date - timedelta(days=7 if row.date.day <= 7 else 14)
        assert row.actual_orders == orders.get((row.id, row.date), 0)
        assert row.baseline_orders == orders.get((row.id, baseline_date), 0)
    errors = forecast[["predicted_orders", "baseline_orders"]].sub(
        forecast.actual_orders, axis=0
    )
    assert errors.predicted_orders.abs().sum() < errors.baseline_orders.abs().sum()


def test_orders_forecast_does_not_leak_holdout_data(receipts, weather):
    without_holdout = daily_orders_forecast(
        receipts.where("date_time < '2023-01-01'"), weather
    )
    with_holdout = daily_orders_forecast(receipts, weather)
    assert_same_rows(
        with_holdout.drop("actual_orders"), without_holdout.drop("actual_orders")
    )


def test_size_classifier_beats_majority_class_without_target_leakage(receipts, weather):
    train_df = with_order_size(receipts.where("date_time < '2022-12-01'"))
    majority_class = (
        train_df.where("order_size != 'Erroneous'").agg(F.mode("order_size")).first()[0]
    )
    predictions = order_size_predictions(receipts, weather)
    sizes = predictions.toPandas()
    model_correct = sizes.order_size == sizes.predicted_size
    baseline_correct = sizes.order_size == majority_class
    assert model_correct.mean() >= baseline_correct.mean() + 0.15

    mask_sql = (
        "if(date_time >= '2022-12-01' AND total_cost BETWEEN 1 AND 1e9, 5D, total_cost)"
    )
    masked_predictions = order_size_predictions(
        receipts.withColumn("total_cost", F.expr(mask_sql)), weather
    )
    assert_same_rows(
        predictions.drop("order_size"), masked_predictions.drop("order_size")
    )


def test_promo_forecast_beats_persistence_without_target_leakage(weather):
    forecast = next_day_promo_forecast(weather)
    forecast_pdf = forecast.toPandas()
    brier_score = ((forecast_pdf.hot_probability - forecast_pdf.is_hot) ** 2).mean()
    assert brier_score <= 0.9 * (forecast_pdf.was_hot != forecast_pdf.is_hot).mean()

    mask_sql = "if(wthr_date >= '2022-09-10' AND avg_tmpr_c BETWEEN -90 AND 60, 40D, avg_tmpr_c)"
    masked_forecast = next_day_promo_forecast(
        weather.withColumn("avg_tmpr_c", F.expr(mask_sql))
    )
    cutoff_filter = "wthr_date <= '2022-09-10'"
    assert_same_rows(
        *(df.where(cutoff_filter).drop("is_hot") for df in (forecast, masked_forecast))
    )


def test_predictions_stay_in_range_on_edge_case_data(spark, odd_dir):
    receipts, weather = read_tables(spark, odd_dir, "receipts", "weather")
    for result, in_range in (
        (
            daily_orders_forecast(receipts, weather),
            "predicted_orders BETWEEN 0 AND 1000",
        ),
        (order_size_predictions(receipts, weather), "predicted_size != 'Erroneous'"),
        (
            next_day_promo_forecast(weather, date(2022, 1, 5)),
            "hot_probability BETWEEN 0 AND 1",
        ),
        (suspicious_receipt_scores(receipts), "score BETWEEN 0 AND 80"),
    ):
        assert collect_sorted_rows(result.selectExpr(in_range).distinct()) == [
            (True,)
        ], in_range


def test_segments_are_compact_and_assigned_by_nearest_centroid(receipts):
    segments = restaurant_segments(receipts).toPandas()
    points = segments[list(SHARE_COLUMN.values())].to_numpy()
    assert sorted(segments.segment.unique()) == [0, 1, 2, 3]
    assert points.sum(axis=1) == pytest.approx(1)

    centroids = np.array(
        [points[segments.segment == segment].mean(axis=0) for segment in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), segments.segment]
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()
    assert (assigned_distances**2).sum() <= 0.3 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    "costs", [[5.0], [5.0, 500.0], [5.0] * 40 + [25.0, 75.0, 500.0]]
)
def test_up_to_four_distinct_size_distributions_get_one_segment_each(spark, costs):
    rows = [
        make_receipt(id=f"{n:02}", total_cost=cost) for n, cost in enumerate(costs)
    ] * 20
    rows += [make_receipt(id="few")] * 19 + [
        make_receipt(id="few", total_cost=NAN),
        make_receipt(id=None),
    ] * 20
    segments = restaurant_segments(create_df(spark, "receipts", rows))
    expected = [
        (f"{n:02}", sorted(set(costs)).index(cost)) for n, cost in enumerate(costs)
    ]
    assert collect_sorted_rows(segments, "id", "segment") == expected


@pytest.mark.parametrize("uplift", [0.0, 0.3])
def test_promo_effect_controls_for_temperature_season_and_restaurant_size(
    spark, uplift
):
    rng = np.random.default_rng(5)
    receipts, readings = [], []
    for n in range(16):
        for offset in range(150):
            timestamp = datetime(2022, 4, 1, 12) + timedelta(days=offset)
            celsius = round(16 + n / 2 + offset / 20 + rng.normal(0, 4), 1)
            baseline_orders = (
                (10 + 2 * n) * (1 + offset / 300) * (1 + 0.02 * (celsius - 25))
            )
            orders = rng.poisson(baseline_orders * (1 + uplift * (celsius > 25)))
            readings.append(
                make_weather_reading(
                    lat=10.0 + n, wthr_date=timestamp.date(), avg_tmpr_c=celsius
                )
            )
            receipts += [
                make_receipt(id=str(n), lat=10.0 + n, date_time=timestamp)
            ] * orders
    tables = create_df(spark, "receipts", receipts), create_df(
        spark, "weather", readings
    )
    estimates = {row.design: row for row in promo_causal_effect(*tables).collect()}
    assert estimates["main"].uplift == pytest.approx(uplift, abs=0.05)
    assert estimates["main"].uplift_low < uplift < estimates["main"].uplift_high
    assert estimates["placebo"].uplift_low < 0 < estimates["placebo"].uplift_high


def test_anomaly_scores_use_per_restaurant_baselines(spark):
    normal_rows = [
        make_receipt(total_cost=20.0 + n % 10, date_time=offset_from_noon(hours=n % 3))
        for n in range(300)
    ]
    anomalies = {
        "cost": {"total_cost": 900.0},
        "refund": {"total_cost": -25.0},
        "discount": {"discount": 0.95},
        "hour": {"date_time": offset_from_noon(hours=-9)},
    }
    outliers = [
        make_receipt(receipt_id=name, **overrides)
        for name, overrides in anomalies.items()
    ]
    other_restaurant_rows = [
        make_receipt(id=name, **overrides) for name, overrides in anomalies.items()
    ] * 50
    null_rows = [dict.fromkeys(make_receipt())]
    invalid_rows = [
        make_receipt(total_cost=NAN),
        make_receipt(discount=NAN),
        make_receipt(id="discount", discount=95.0),
    ]
    rows = normal_rows + outliers + other_restaurant_rows + null_rows + invalid_rows
    scores = suspicious_receipt_scores(create_df(spark, "receipts", rows))
    assert scores.count() == len(rows)
    flagged = collect_sorted_rows(
        scores.where("score > 5"), "receipt_id", "main_reason"
    )
    assert flagged == [(name, name) for name in sorted(anomalies)]


def test_extremely_rare_cost_outlier_and_refund_score_equally(spark):
    normal_df = create_df(spark, "receipts", [make_receipt()])
    normal_df = normal_df.withColumn("n", F.expr("explode(sequence(1, 2100000))"))
    outliers_df = create_df(
        spark,
        "receipts",
        [make_receipt(total_cost=9e9), make_receipt(total_cost=-25.0)],
    )
    scores = suspicious_receipt_scores(normal_df.drop("n").union(outliers_df)).where(
        "score > 1"
    )
    expected_bits = pytest.approx(21, abs=0.01)
    assert collect_sorted_rows(scores, "main_reason", "score") == [
        ("cost", expected_bits),
        ("refund", expected_bits),
    ]


def test_orders_forecast_uses_prior_year_history(receipts, weather):
    without_january_saturdays = receipts.where(
        "NOT (date_time LIKE '2022-01-%' AND weekday(date_time) = 5)"
    )
    forecasts = (
        daily_orders_forecast(df, weather)
        for df in (receipts, without_january_saturdays)
    )
    full_forecast, filtered_forecast = (
        np.array(collect_sorted_rows(df, "predicted_orders")) for df in forecasts
    )
    assert np.abs(full_forecast - filtered_forecast).max() > 0.01


def test_trading_days_include_zero_order_days_except_closures(spark):
    timestamps = (
        datetime(2000, 1, 1, 0, 5),
        offset_from_noon(),
        offset_from_noon(100),
        offset_from_noon(103),
    )
    receipts = create_df(
        spark,
        "receipts",
        [make_receipt(date_time=timestamp) for timestamp in timestamps],
    )
    weather = create_df(spark, "weather", [])
    assert trading_days(receipts, weather).count() == 104
    assert trading_days(receipts, weather, closed_after_days=2).count() == 5


def test_promo_effect_uses_days_from_all_years(spark):
    timestamps = [datetime(year, 1, day) for year in (2021, 2023) for day in (1, 2, 3)]
    receipts = create_df(
        spark,
        "receipts",
        [make_receipt(date_time=timestamp) for timestamp in timestamps],
    )
    hot_readings = [
        make_weather_reading(wthr_date=timestamp.date(), avg_tmpr_c=27.0)
        for timestamp in timestamps
    ]
    effect = promo_causal_effect(
        receipts, create_df(spark, "weather", hot_readings)
    ).where("design = 'main'")
    assert collect_sorted_rows(effect, "promo_days") == [(6,)]


def test_four_size_distributions_yield_four_segments_even_if_similar_or_rare(spark):
    size_distributions = [(20, 0, 0)] * 300 + [(0, 0, 20), (19, 1, 0), (999, 1, 0)]
    rows = [
        make_receipt(id=f"{n}", total_cost=cost)
        for n, counts in enumerate(size_distributions)
        for cost, count in zip((5.0, 25.0, 500.0), counts)
        for _ in range(count)
    ]
    segment_sizes = (
        restaurant_segments(create_df(spark, "receipts", rows))
        .groupBy("segment")
        .count()
    )
    assert collect_sorted_rows(segment_sizes) == [(0, 300), (1, 1), (2, 1), (3, 1)]


def test_trial_controls_approximate_exact_nearest_neighbours(receipts):
    receipts_pdf = receipts.where(
        "year(date_time) = 2022 AND id IS NOT NULL"
    ).toPandas()
    counts = pd.crosstab(
        receipts_pdf.id,
        24 * receipts_pdf.date_time.dt.weekday + receipts_pdf.date_time.dt.hour,
    )
    profiles = counts.div(np.linalg.norm(counts, axis=1), axis=0)
    cosine_similarities = profiles @ profiles.T
    controls = promo_trial_controls(receipts, styles_searched=2).collect()
    assert (
        len({(row.id, row.control_id) for row in controls})
        == len(controls)
        == 5 * len(counts)
    )
    similarity_gaps = []
    for restaurant_id, rank, control_id, similarity in controls:
        candidate_similarities = cosine_similarities[restaurant_id].drop(restaurant_id)
        assert similarity == pytest.approx(candidate_similarities[control_id], abs=1e-9)
        similarity_gaps.append(candidate_similarities.nlargest(rank).min() - similarity)
    assert (
        np.mean(similarity_gaps) <= 0.01 and np.quantile(similarity_gaps, 0.95) <= 0.03
    )


@pytest.mark.parametrize(
    ("hours", "each"), [([0], 0), ([0, 0, 5], 2), ([0] * 30 + [1, 2], 5)]
)
def test_trial_controls_include_all_candidates_up_to_five(spark, hours, each):
    rows = [
        make_receipt(id=f"{n}", date_time=offset_from_noon(hours=hour))
        for n, hour in enumerate(hours)
    ]
    controls = promo_trial_controls(
        create_df(spark, "receipts", rows), styles_searched=1
    ).collect()
    assert len(controls) == each * len(hours)
    for restaurant_id, _, control_id, similarity in controls:
        assert similarity == (hours[int(restaurant_id)] == hours[int(control_id)])
