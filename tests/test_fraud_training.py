"""The training table for fraud against plain Python."""

import os
import random
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
from ledgerline.plans import fraud_training
from tests.conftest import data_root


def expected(changes, reviews, customers, merchants):
    first, paid, refunded = {}, defaultdict(list), defaultdict(list)
    for r in sorted({r.seq: r for r in changes}.values(), key=lambda r: r.seq):
        if r.op in ("c", "r") and r.after and r.after.transaction_id is not None:
            first.setdefault(r.after.transaction_id, (r.after, r.ts_ms))
        if r.op == "u" and r.after and r.after.status == "REFUNDED" and not (r.before and r.before.status == "REFUNDED"):
            refunded[r.after.merchant_id].append(r.ts_ms)
    for image, at in first.values():
        paid["customer", image.customer_id].append(at)
        paid["merchant", image.merchant_id].append(at)
    for times in (*paid.values(), *refunded.values()):
        times.sort()
    since, category = {c.customer_id: c.created_at for c in customers}, {m.merchant_id: m.category for m in merchants}
    rows = Counter()
    for review in reviews:
        if review.transaction_id not in first:
            continue
        p, at = first[review.transaction_id]
        before = lambda times, key, at: 0 if key is None else bisect_left(times, at)
        of_customer, of_merchant = paid["customer", p.customer_id], paid["merchant", p.merchant_id]
        payments = before(of_customer, p.customer_id, at)
        rows[(
            review.transaction_id, review.is_fraud, p.customer_id, p.merchant_id, p.amount, p.payment_method, p.transaction_time, p.updated_at,
            since.get(p.customer_id), category.get(p.merchant_id), payments, payments - before(of_customer, p.customer_id, at - 3_600_000),
            before(of_merchant, p.merchant_id, at), before(refunded[p.merchant_id], p.merchant_id, at),
        )] += 1
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_training_set_equals_plain_python(spark, scale):
    folder = os.path.join(data_root(), scale)
    tables = [spark.read.parquet(f"{folder}/{name}.parquet").collect() for name in ("transaction_changes", "fraud_reviews", "customers", "merchants")]
    found = fraud_training.fraud_training_set(spark, folder)
    assert found.columns[-4:] == fraud_training.COUNTS
    assert Counter(tuple(r) for r in found.collect()) == expected(*tables)
