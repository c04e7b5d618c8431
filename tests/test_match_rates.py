"""Tests for grid precision match rates when the input exceeds the per-task row limit."""

from tests.comparing import collect_sorted_rows
from tests.rows import create_df, make_weather_reading, make_receipt
from tillcast import session
from tillcast.operators.audits import grid_precision_match_rates


def test_task_count_scales_with_groups_across_all_grid_precisions(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    sc = spark.sparkContext
    num_sites = 3 * max(sc.defaultParallelism, 8)
    receipts = create_df(
        spark, "receipts", [make_receipt(lng=float(n)) for n in range(num_sites)]
    )
    weather = create_df(
        spark, "weather", [make_weather_reading(lng=float(n)) for n in range(num_sites)]
    )
    sc.setLocalProperty("spark.jobGroup.id", "grids")
    try:
        with session.settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            rates = collect_sorted_rows(grid_precision_match_rates(receipts, weather))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert rates == [
        (precision, num_sites, num_sites, 0, num_sites) for precision in range(5)
    ]

    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("grids"))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) == num_sites
