"""Tests for selecting trial controls by cosine similarity across slices of sales profiles."""

import numpy as np

from tests.comparing import collect_sorted_rows
from tests.rows import create_df, offset_from_noon, make_receipt
from tillcast.models import trial_controls


def test_sliced_search_matches_brute_force_and_breaks_ties_by_lowest_id(
    spark, monkeypatch
):
    monkeypatch.setattr(trial_controls, "PROFILES_PER_SLICE", 12)
    hourly_counts = np.random.default_rng(0).integers(1, 4, (60, 3))
    receipts = [
        make_receipt(id=f"{id:02}", date_time=offset_from_noon(hours=hour))
        for (id, hour), count in np.ndenumerate(hourly_counts)
        for _ in range(count)
    ]
    controls_df = trial_controls.promo_trial_controls(
        create_df(spark, "receipts", receipts), max_styles=2
    )

    profiles = hourly_counts / np.linalg.norm(hourly_counts, axis=1, keepdims=True)
    similarities = (profiles @ profiles.T).round(9)
    np.fill_diagonal(similarities, -1)
    assert collect_sorted_rows(controls_df) == [
        (f"{id:02}", rank, f"{control_id:02}", row[control_id])
        for id, row in enumerate(similarities)
        for rank, control_id in enumerate(np.argsort(-row, kind="stable")[:5], start=1)
    ]
