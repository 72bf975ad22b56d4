"""Batch jobs against their DuckDB check queries, on the small and the odd tables."""

import os
from collections import defaultdict

import pytest

from ledgerline.plans import  lateness, payments
from tests.conftest import data_root
from tests.oracle import duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request):
    d = os.path.join(data_root(), request.param)
    return d, duck(d)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_watermark_backtest_equals_plain_python(spark, scale):
    folder = os.path.join(data_root(), scale)
    log = sorted({r["seq"]: r for r in payments.changes_table(spark, folder).collect()}.values(), key=lambda r: r["seq"])
    delays = (5, 60, 600, 3_600, 86_400)
    late, missed, top = dict.fromkeys(delays, 0), {d: defaultdict(lambda: [0, 0]) for d in delays}, None
    for r in log:
        after, before = r["after"] if r["op"] in "cru" else None, r["before"] if r["op"] in "ud" else None
        counted = [(s, p) for s, p in ((1, after), (-1, before)) if p and p["status"] == "SUCCESS" and p["amount"] is not None and p["amount"] > 0]
        times = [p["transaction_time"] for p in (r["after"], r["before"]) if p and p["transaction_time"] is not None]
        time = times[0] // 1000 if times else None
        for d in delays:
            if counted and None not in (top, time) and top - d * 1000 >= time // 60_000 * 60_000 + 59_999:
                late[d] += 1
                for sign, p in counted:
                    window = missed[d][p["transaction_time"] // 60_000_000, p["merchant_id"]]
                    window[0] += sign * p["amount"]
                    window[1] += sign
        top = time if top is None else top if time is None else max(top, time)
    found = {r["delay_seconds"]: tuple(r)[1:] for r in lateness.watermark_backtest(spark, folder).collect()}
    assert found == {
        d: (late[d], sum(w != [0, 0] for w in missed[d].values()), sum(w[0] for w in missed[d].values() if w[0] > 0), -sum(w[0] for w in missed[d].values() if w[0] < 0))
        for d in delays
    }
    assert late[5] > late[3_600] >= 0
