"""Repairs of the serving tables: right versions, and nothing left for a second run."""

from collections import defaultdict

import pytest

from ledgerline.plans import repairs, store
from tests.conftest import data_root

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_wrong_minutes_are_corrected_once(spark, scale, tmp_path):
    folder = f"{data_root()}/{scale}"
    due = defaultdict(lambda: [0, 0])
    for p in store.latest_transactions(spark, folder).collect():
        minute = due[p.transaction_time.replace(second=0, microsecond=0), p.merchant_id]
        minute[0] += p.amount
        minute[1] += 1
    stored = {(w.window_start, w.merchant_id): [w.total_revenue, w.transaction_count] for w in store.latest_windows(spark, folder).collect()}
    want = {k: due.get(k, [0, 0]) for k in due.keys() | stored.keys() if due.get(k, [0, 0]) != stored.get(k)}
    run = lambda: repairs.revenue_store_repair_job(spark, folder, str(tmp_path / "repairs"))
    found = run().collect()
    assert len(found) == len(want) and {(r.window_start, r.merchant_id): [r.total_revenue, r.transaction_count] for r in found} == want
    assert all((r.window_end - r.window_start).total_seconds() == 60 and r.merchant_name is not None for r in found)
    assert run().count() == 0
