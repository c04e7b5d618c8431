"""Test that streaming deduplication limits full-row comparison to duplicate receipt IDs."""

from tests.comparing import assert_same_rows
from tests.rows import write_stream_input, create_df, make_receipt
from tillcast.schemas import RECEIPTS
from tillcast.sources.watched import watch_parquet
from tillcast.streams import dedup
from tillcast.streams.running import RunConfig


def test_only_receipts_with_duplicate_ids_are_compared(spark, tmp_path, monkeypatch):
    original_unseen = dedup._unseen
    compared_counts = []

    def spy_on_unseen(rows, seen):
        compared_counts.append((rows.count(), seen.count()))
        return original_unseen(rows, seen)

    monkeypatch.setattr(dedup, "_unseen", spy_on_unseen)
    unique_rows = [make_receipt(receipt_id=f"{n}") for n in range(200)]
    reused_id_row = make_receipt(receipt_id="2", total_cost=1.0)
    output_path = f"{tmp_path}/output"
    run_config = RunConfig(f"{tmp_path}/checkpoint", available_now=True)
    for batch in (
        [*unique_rows[:100], unique_rows[0]],
        [*unique_rows[100:], unique_rows[1], reused_id_row],
    ):
        write_stream_input(tmp_path / "inbox", "receipts", batch)
        receipts = watch_parquet(spark, f"{tmp_path}/inbox", RECEIPTS)
        dedup.start_receipt_dedup(receipts, output_path, run_config).awaitTermination()
    assert compared_counts == [(2, 0), (2, 2)]
    deduplicated_df = dedup.read_deduplicated_receipts(spark, output_path)
    assert_same_rows(
        deduplicated_df, create_df(spark, "receipts", [*unique_rows, reused_id_row])
    )
