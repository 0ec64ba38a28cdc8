"""Table lifecycle and the stream preview."""

from __future__ import annotations

from tallyline.plans import ledger as ledger_plans
from tallyline.plans import streams


def test_catalog_lifecycle_lists_then_drops(spark, tiny):
    rows = ledger_plans.catalog_lifecycle(spark, tiny).collect()
    created = {r["table_name"] for r in rows if r["step"] == "created"}
    dropped = {r["table_name"] for r in rows if r["step"] == "dropped"}
    assert {"finance", "trade_amount_monthly", "statement_rejects"} <= created
    assert not dropped & created


def test_stream_preview_keeps_three_messages_per_batch(spark, tiny, capsys):
    rows = streams.stream_preview(spark, tiny).collect()
    per_batch = {}
    for r in rows:
        per_batch[r["batch_id"]] = per_batch.get(r["batch_id"], 0) + 1
    assert per_batch and all(n <= 3 for n in per_batch.values())
