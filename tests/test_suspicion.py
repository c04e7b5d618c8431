"""Tests for the per-restaurant statistics materialized when scoring suspicious receipts."""

import itertools
import math

import pytest

from tests.comparing import collect_sorted_rows
from tests.rows import create_df, offset_from_noon, make_receipt
from tillcast.models import suspicion
from tillcast.sources.scratch import materialize


def test_scoring_materializes_one_row_per_restaurant_across_feature_combinations(
    spark, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(suspicion, "materialize", materialize_spy)
    combinations = itertools.product(
        ("1", None), (-1.0, 10.0, 20.0, 90.0), (0.0, 0.4), range(6)
    )
    receipts = [
        make_receipt(
            id=id,
            total_cost=cost,
            discount=discount,
            date_time=offset_from_noon(hours=hour),
        )
        for id, cost, discount, hour in combinations
    ]
    scores_df = suspicion.suspicious_receipt_scores(
        create_df(spark, "receipts", receipts)
    )
    assert [df.count() for df in materialized_dfs] == [2]

    scored_rows = collect_sorted_rows(scores_df, "total_cost", "discount", "score")
    odds_by_cost = {-1.0: 4, 10.0: 3 / 2, 20.0: 1, 90.0: 3}
    assert len(scored_rows) == len(receipts)
    for cost, discount, score in scored_rows:
        assert score == pytest.approx(math.log2(odds_by_cost[cost]) + (discount > 0))
