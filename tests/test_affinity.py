"""Similar merchants against plain Python and SQL."""

import random
from collections import defaultdict

import pytest

from ledgerline.plans import affinity


def plainly(visits, wanted=10):
    customers = defaultdict(set)
    for merchant, customer in visits:
        if merchant is not None and customer is not None:
            customers[merchant].add(customer)
    rows = set()
    for a, mine in customers.items():
        alike = sorted((-len(mine & theirs) / len(mine | theirs), b, len(mine & theirs)) for b, theirs in customers.items() if b != a and mine & theirs)
        rows |= {(a, rank, b, shared, -score) for rank, (score, b, shared) in enumerate(alike[:wanted], 1)}
    return rows


@pytest.mark.parametrize("wanted", [2, 10])
def test_similar_merchants_equal_plain_python(spark, wanted):
    """Two customers pay everywhere; some merchants are copies, some have one customer, one stands alone."""
    pick = random.Random(5)
    visits = [(m, c) for m in range(60) for c in ("everywhere", "nearly")[: 1 + (m % 7 > 0)]]
    visits += [(m, f"{m % 6}-{pick.randrange(30)}") for m in range(50) for _ in range(pick.choice([1, 5, 40]))]
    visits += [(m + 100, c) for m, c in visits if m < 5] + [(999, "nobody else"), (None, "nearly"), (3, None)]
    numbers = {c: i for i, c in enumerate(dict.fromkeys(c for _, c in visits if c))}
    visits = [(m, numbers.get(c)) for m, c in visits]
    found = affinity.most_alike(spark.createDataFrame(visits + visits[::3], "merchant_id long, customer_id long"), wanted)
    assert {tuple(r) for r in found.collect()} == plainly(visits, wanted)


@pytest.mark.parametrize("busy", [1, 3])
def test_customers_who_pay_everywhere_pair_few_merchants(spark, monkeypatch, busy):
    """300 merchants share hardly more than their busiest customers; ties and merchants of several busy ones included."""
    pick = random.Random(busy)
    visits = [(m, c) for m in range(300) for c in range(busy) if pick.random() < 0.8]
    visits += [(m, pick.randrange(10, 2000)) for m in range(300) for _ in range(pick.choice([0, 1, 3, 6]))]
    stored = {}
    monkeypatch.setattr(affinity, "write_and_reread", lambda df, job, store=affinity.write_and_reread: stored.setdefault(job, store(df, job)))
    found = affinity.most_alike(spark.createDataFrame(visits, "merchant_id long, customer_id long"))
    assert {tuple(r) for r in found.collect()} == plainly(visits)
    assert stored["merchant_pairs"].count() < 1_000


def test_no_visits(spark):
    assert affinity.most_alike(spark.createDataFrame([], "merchant_id long, customer_id long")).count() == 0
