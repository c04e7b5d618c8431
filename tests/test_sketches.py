"""Compare sketch-based estimates with exact counts."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows, run_duckdb_sql
from tillcast.operators.sketches import busiest_cells
from tillcast.plans.sales import approx_cost_quantiles, approx_distinct_receipts

DISTINCT_RECEIPTS_SQL = """
    SELECT franchise_id, date_trunc('month', date_time)::DATE AS month_start,
           count(*) AS receipt_rows, count(DISTINCT receipt_id) AS distinct_receipts
    FROM receipts
    WHERE franchise_id IS NOT NULL AND receipt_id IS NOT NULL AND date_time IS NOT NULL
    GROUP BY franchise_id, ROLLUP (month_start)
"""
COSTS_SQL = "SELECT country, total_cost FROM receipts WHERE year(date_time) = 2022"


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_receipts_are_within_five_percent(spark, data_dir):
    exact_counts = run_duckdb_sql(DISTINCT_RECEIPTS_SQL, data_dir).to_pylist()
    estimates = {
        row[:2]: row for row in approx_distinct_receipts(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_counts)
    for expected in exact_counts:
        row = estimates[expected["franchise_id"], expected["month_start"]]
        assert row.receipt_rows == expected["receipt_rows"]
        assert row.distinct_receipts == pytest.approx(
            expected["distinct_receipts"], rel=0.05, abs=2
        )


def test_cost_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    costs_by_country = {}
    for row in run_duckdb_sql(COSTS_SQL, data_dir).to_pylist():
        if row["total_cost"] is not None and 0 < row["total_cost"] <= 21474836470:
            costs_by_country.setdefault(row["country"], []).append(row["total_cost"])
    quantiles = approx_cost_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 6 * len(costs_by_country)
    for row in quantiles:
        costs = costs_by_country[row.country]
        assert row.order_count == len(costs)
        assert sum(cost < row.cost for cost in costs) <= len(costs) * (
            row.pct / 100 + 0.005
        )
        assert sum(cost <= row.cost for cost in costs) >= len(costs) * (
            row.pct / 100 - 0.005
        )


def test_busiest_cells_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    lat_sql = "CASE WHEN id % 3 = 0 THEN 80D WHEN id % 450 = 1 THEN 81D ELSE id % 7001 / 100D END"
    receipts = spark.range(90_000).select(
        F.expr(lat_sql).alias("lat"), F.lit(5.0).alias("lng")
    )
    assert collect_sorted_rows(busiest_cells(receipts)) == [
        (80.0, 5.0, 30_000),
        (81.0, 5.0, 200),
    ]
