"""Tests for business rules on small inputs with hand-computed expected results."""

from datetime import date, datetime

from tests.comparing import collect_sorted_rows
from tests.rows import (
    NAN,
    day,
    create_df,
    make_restaurant,
    offset_from_noon,
    make_weather_reading,
    make_receipt,
    make_report_row,
    make_weather_revision,
)
from tillcast.operators import (
    audits,
    deliveries,
    demand,
    directory,
    growth,
    promotion,
    revenue,
    weather_series,
)


def readings(spark, temperatures: dict[int, float]):
    rows = [
        make_weather_reading(wthr_date=day(offset), avg_tmpr_c=temp_c)
        for offset, temp_c in temperatures.items()
    ]
    return create_df(spark, "weather", rows)


def test_ranking_breaks_rounded_revenue_ties_by_id(spark):
    costs = {"9": 10.004, "10": 10.001, "best": 10.01, "last": 9.99}
    receipts = create_df(
        spark,
        "receipts",
        [make_receipt(id=id, total_cost=cost) for id, cost in costs.items()],
    )
    ranks = collect_sorted_rows(
        revenue.top_restaurants_by_city(receipts), "city_rank", "id"
    )
    assert ranks == [(1, "best"), (2, "10"), (3, "9")]


def test_prior_period_revenue_is_null_for_missing_months(spark):
    costs = {(2021, 12): 10.0, (2022, 1): 20.0, (2022, 3): 30.0, (2022, 12): 40.0}
    receipts = [
        make_receipt(date_time=datetime(*month, 5), total_cost=cost)
        for month, cost in costs.items()
    ]
    receipts.append(
        make_receipt(
            franchise_id="rival", date_time=datetime(2022, 3, 31), total_cost=90.0
        )
    )
    monthly_df = revenue.franchise_monthly_share(create_df(spark, "receipts", receipts))
    columns = "revenue", "country_share", "previous_month_revenue", "year_ago_revenue"
    assert collect_sorted_rows(monthly_df.filter("franchise_id = '10'"), *columns) == [
        (10.0, 1.0, None, None),
        (20.0, 1.0, 10.0, None),
        (30.0, 0.25, None, None),
        (40.0, 1.0, None, 10.0),
    ]


def test_rolling_sums_span_year_boundary_and_ytd_resets(spark):
    costs = {
        (2021, 12, 25): 1.0,
        (2021, 12, 26): 2.0,
        (2022, 1, 1): 4.0,
        (2022, 1, 22): 8.0,
    }
    receipts = [
        make_receipt(date_time=datetime(*date_parts), total_cost=cost)
        for date_parts, cost in costs.items()
    ]
    rolling_df = revenue.rolling_sales(create_df(spark, "receipts", receipts))
    assert collect_sorted_rows(
        rolling_df, "revenue", "revenue_7d", "revenue_28d", "revenue_ytd"
    ) == [
        (1, 1, 1, 1),
        (2, 3, 3, 3),
        (4, 6, 7, 4),
        (8, 8, 14, 12),
    ]


def test_gap_fill_interpolates_only_gaps_up_to_seven_days(spark):
    filled_df = weather_series.weather_gap_fill(
        readings(spark, {0: 0.0, 4: 999.9, 8: 16.0, 17: 5.0})
    )
    expected_rows = [(day(n), 2.0 * n, 0 < n < 8) for n in range(9)] + [
        (day(17), 5.0, False)
    ]
    assert (
        collect_sorted_rows(filled_df, "wthr_date", "avg_tmpr_c", "filled")
        == expected_rows
    )


def test_temperature_is_forward_filled_up_to_seven_days(spark):
    receipts = create_df(
        spark,
        "receipts",
        [make_receipt(date_time=offset_from_noon(offset)) for offset in (-1, 7, 8)],
    )
    filled_df = weather_series.last_known_temperature(
        receipts, readings(spark, {0: 12.0})
    )
    assert collect_sorted_rows(filled_df, "date", "avg_tmpr_c") == [
        (day(-1), None),
        (day(7), 12),
        (day(8), None),
    ]


def test_hot_spell_ends_on_missing_day_or_temperature_at_threshold(spark):
    weather = readings(
        spark, {0: 26.0, 1: 31.0, 2: 26.0, 4: 26.0, 5: 26.0, 6: 25.0, 7: 26.0}
    )
    receipts = create_df(
        spark,
        "receipts",
        [make_receipt(date_time=offset_from_noon(offset)) for offset in (2, 2, 3)],
    )
    spells = collect_sorted_rows(promotion.hot_spells(weather, receipts))
    assert spells == [(10.0, 20.0, day(0), day(2), 3, 31.0, 2)]


def test_heat_region_crosses_antimeridian_but_not_pole(spark):
    coordinates = [(0.1, 179.9), (-0.1, -179.9), (89.9, 0.1), (89.9, -179.9)]
    hot_weather = create_df(
        spark,
        "weather",
        [
            make_weather_reading(lat=lat, lng=lng, avg_tmpr_c=30.0)
            for lat, lng in coordinates
        ],
    )
    restaurants = create_df(
        spark,
        "restaurants",
        [make_restaurant(lat=lat, lng=lng) for lat, lng in coordinates[:2]],
    )
    regions = collect_sorted_rows(
        promotion.heat_regions(hot_weather, restaurants),
        "region_id",
        "cells",
        "restaurant_count",
    )
    assert regions == [("2pbp", 2, 1), ("bpbp", 1, 0), ("upbp", 1, 0)]


def test_cost_quantiles_are_never_interpolated(spark):
    receipts = [
        make_receipt(total_cost=cost) for cost in (1.0, 2.0, 3.0, 4.0, -9.0, NAN)
    ]
    receipts.append(make_receipt(date_time=offset_from_noon(2, hours=11)))
    hourly_df = demand.weekday_hour_demand(create_df(spark, "receipts", receipts)).drop(
        "franchise_id"
    )
    assert collect_sorted_rows(hourly_df) == [
        (5, 12, 4, 2.0, 4.0, 0.8),
        (7, 23, 1, 25.0, 25.0, 0.2),
    ]


def test_transitions_require_consecutive_days_and_error_only_days_count_as_tiny(spark):
    costs = {0: 25.0, 1: None, 2: 25.0, 3: 500.0, 5: 25.0}
    receipts = [
        make_receipt(date_time=offset_from_noon(offset), total_cost=cost)
        for offset, cost in costs.items()
    ]
    transitions_df = demand.popular_type_transitions(
        create_df(spark, "receipts", receipts)
    ).drop("franchise_id")
    assert collect_sorted_rows(transitions_df) == [
        ("Small", "Large", 1, 0.5),
        ("Small", "Tiny", 1, 0.5),
        ("Tiny", "Small", 1, 1.0),
    ]


def test_reverting_to_previous_franchise_creates_new_version(spark):
    franchises_by_day = {0: "aab", 9: "ba", 10: "b", 20: "a"}
    receipts = [
        make_receipt(date_time=offset_from_noon(offset), franchise_id=id)
        for offset, ids in franchises_by_day.items()
        for id in ids
    ]
    history_df = directory.restaurant_history(create_df(spark, "receipts", receipts))
    assert collect_sorted_rows(
        history_df, "version_no", "franchise_id", "valid_from", "valid_to"
    ) == [
        (1, "a", day(0), day(10)),
        (2, "b", day(10), day(20)),
        (3, "a", day(20), None),
    ]


def test_resend_diff_compares_only_resent_cities(spark):
    unchanged_row = make_restaurant(id="same", lat=NAN, franchise_id=None)
    old_rows = [
        unchanged_row,
        unchanged_row,
        make_restaurant(id="moved"),
        make_restaurant(id="gone"),
        make_restaurant(city="Elsewhere"),
    ]
    new_rows = [
        unchanged_row,
        make_restaurant(id="moved", lat=11.0),
        make_restaurant(id="new"),
    ]
    input_dfs = create_df(spark, "restaurants", old_rows), create_df(
        spark, "restaurants", new_rows
    )
    assert dict(
        collect_sorted_rows(
            directory.restaurant_resend_diff(*input_dfs), "id", "status"
        )
    ) == {
        "same": "unchanged",
        "moved": "changed",
        "gone": "removed",
        "new": "added",
    }


def test_city_variants_map_to_most_common_spelling_within_country(spark):
    restaurants = [
        make_restaurant(),
        make_restaurant(),
        make_restaurant(city=" NORTHPORT"),
        make_restaurant(country="XB", city="x"),
    ]
    corrections_df = directory.city_spelling_repairs(
        create_df(spark, "restaurants", restaurants)
    )
    assert collect_sorted_rows(corrections_df) == [
        ("XA", " NORTHPORT", 1, "XA", "Northport")
    ]


def test_audits_count_each_dropped_receipt_once_and_report_join_fanout(spark):
    receipts = [
        make_receipt(date_time=None, lat=None),
        make_receipt(date_time=offset_from_noon(200), lat=None),
    ]
    receipts += [
        make_receipt(lng=None),
        *(make_receipt(date_time=offset_from_noon(offset)) for offset in (0, 0, 1, 2)),
    ]
    weather = [
        make_weather_reading(),
        make_weather_reading(),
        make_weather_reading(avg_tmpr_c=NAN),
    ]
    weather.append(make_weather_reading(wthr_date=day(1), avg_tmpr_c=0.0))
    input_dfs = create_df(spark, "receipts", receipts), create_df(
        spark, "weather", weather
    )
    assert collect_sorted_rows(audits.report_drop_funnel(*input_dfs)) == [
        ("1", 1, 1, 1, 1, 1, 2)
    ]
    assert collect_sorted_rows(audits.weather_fanout_audit(*input_dfs)) == [
        (10.0, 20.0, day(0), 3, 2, 2, 4)
    ]


def test_site_scorecard_spans_first_to_last_reading(spark):
    weather = [
        make_weather_reading(),
        make_weather_reading(),
        make_weather_reading(avg_tmpr_c=21.0),
        make_weather_reading(wthr_date=day(1)),
    ]
    weather.append(make_weather_reading(wthr_date=day(4), avg_tmpr_c=999.9))
    scorecard_df = deliveries.weather_site_scorecard(
        create_df(spark, "weather", weather)
    )
    assert collect_sorted_rows(scorecard_df) == [
        (10.0, 20.0, day(0), day(4), 2, 3, 1, 2, 1)
    ]


def test_settling_time_uses_latest_revision(spark):
    revisions = [
        make_weather_revision(1, issued_at=offset_from_noon(9)),
        make_weather_revision(2, issued_at=offset_from_noon(1)),
    ]
    revisions += [
        make_weather_revision(2 + n, lat=float(n), issued_at=offset_from_noon(2))
        for n in (1, 2, 3)
    ]
    settling_times_df = deliveries.weather_settling_times(
        create_df(spark, "weather_revisions", revisions)
    )
    assert collect_sorted_rows(settling_times_df) == [
        ("XA", 2, 3, 0.75),
        ("XA", 9, 1, 1.0),
    ]


def test_feed_gap_is_likely_hot_only_between_hot_days(spark):
    temperatures = {0: 30.0, 3: 26.0, 4: 26.0, 6: 25.0}
    feed = [
        make_report_row(date=day(offset), avg_tmpr_c=temp_c)
        for offset, temp_c in temperatures.items()
    ]
    gaps_df = deliveries.promo_feed_gaps(create_df(spark, "report_feed", feed))
    assert collect_sorted_rows(gaps_df) == [
        ("1", day(1), day(2), 2, True),
        ("1", day(5), day(5), 1, False),
    ]


def test_growth_decomposes_into_restaurants_traffic_and_spend(spark):
    july_receipts = [
        make_receipt(total_cost=10.0),
        make_receipt(id="lost", total_cost=7.0),
    ]
    august_receipts = [make_receipt(total_cost=15.0)] * 2 + [
        make_receipt(id="gained", total_cost=5.0)
    ]
    receipts = july_receipts + [
        {**row, "date_time": offset_from_noon(31)} for row in august_receipts
    ]
    monthly_df = growth.like_for_like_sales(
        create_df(spark, "receipts", receipts)
    ).drop("franchise_id")
    assert collect_sorted_rows(monthly_df) == [
        (date(2022, 7, 1), 0, 2, 0, 0, 17, 0, 0, None, None),
        (date(2022, 8, 1), 1, 1, 1, 30, 5, 10, 7, 2.0, 1.5),
    ]


def test_new_restaurant_impact_uses_distant_established_restaurants_as_controls(spark):
    def make_receipts(offsets, **overrides):
        return [
            make_receipt(date_time=offset_from_noon(offset), **overrides)
            for offset in offsets
        ]

    receipts = make_receipts([0], id="new") + [
        make_receipt(id="new", date_time=datetime(2000, 1, 1))
    ]
    receipts += make_receipts([-28, -1, -1, 27], id="next door", lat=10.005)
    receipts += make_receipts(
        [-29, -5, 28], id="over the border", country="XB", franchise_id="other"
    )
    receipts += make_receipts([-27, 27], id="too young") + make_receipts(
        [-28, 0, 27], id="control", lat=11.0
    )
    impact_df = growth.new_restaurant_impact(create_df(spark, "receipts", receipts))
    assert collect_sorted_rows(impact_df) == [("new", day(0), 2, 1, 4, 1, 1, 2, 0.125)]
