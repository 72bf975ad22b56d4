"""The settlement ledger against plain Python."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerline.plans import payments, settlement
from ledgerline.schemas import TRANSACTION_CHANGES
from tests.conftest import data_root
from tests.fixtures import image


def worth(picture):
    return picture[3] if picture and picture[5] == "SUCCESS" and picture[3] is not None and picture[3] > 0 else Decimal(0)


def ledger(rows):
    days = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for seq, op, before, after, ts in {r[0]: r for r in rows}.values():
        before, after = before if op in "ud" else None, after if op in "cru" else None
        for merchant in {p[2] for p in (before, after) if p}:
            moved = sum(worth(p) * sign for p, sign in ((after, 1), (before, -1)) if p and p[2] == merchant)
            if moved:
                days[merchant, dt.datetime.fromtimestamp(ts / 1000, dt.timezone.utc).date()][moved < 0] += abs(moved)
    out, balance = {}, defaultdict(Decimal)
    for (merchant, day), (credited, debited) in sorted(days.items(), key=lambda kv: kv[0][1]):
        balance[merchant] += credited - debited
        out[merchant, day] = (credited, debited, balance[merchant])
    return out


def rows_of(df):
    return {(r.merchant_id, r.day): (r.credited, r.debited, r.balance) for r in df.collect()}


def test_ledger_equals_plain_python(spark):
    """Payments change amount, status and merchant; some changes lack images or come twice."""
    pick = random.Random(2)
    pictures = [image("t", 1, pick.choice([None, 10, 20, 30]), pick.choice(["5.00", "7.25", "0.00", "-3.00"]), pick.choice(["SUCCESS", "SUCCESS", "success", "REFUNDED", None]), 0) for _ in range(40)]
    rows = [(seq, pick.choice("cruudx"), pick.choice([None, *pictures]), pick.choice([None, *pictures]), 1_704_000_000_000 + seq * 3_000_000) for seq in range(300)]
    found = settlement.settlement_ledger(spark.createDataFrame(rows + rows[::5], TRANSACTION_CHANGES))
    assert rows_of(found) == ledger(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ledger_of_the_stored_log(spark, scale):
    folder = f"{data_root()}/{scale}"
    found = rows_of(settlement.merchant_settlement_ledger(spark, folder))
    assert found == ledger([tuple(r) for r in payments.changes_table(spark, folder).collect()])
    if scale == "sf0.01":
        last = {merchant: row[2] for (merchant, _), row in sorted(found.items(), key=lambda kv: kv[0][1])}
        totals = {r.merchant_id: r.total for r in payments.valid_transactions(spark, folder).groupBy("merchant_id").agg({"amount": "sum"}).toDF("merchant_id", "total").collect()}
        assert {m: b for m, b in last.items() if b} == totals
