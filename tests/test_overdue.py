"""Overdue alerts against plain Python, in one batch and over many."""

import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.schemas import TRANSACTION_CHANGES
from ledgerline.sources.tables import stream_folder
from ledgerline.streaming import overdue
from tests.conftest import data_root
from tests.fixtures import image

MINUTE = 60_000
START = 1_704_067_200_000


def expected(rows, limit=overdue.LIMIT_MS):
    """seq -> (transaction_id, customer, merchant, amount, since, end, status at the end)."""
    clock = max((r[4] for r in rows if r[4] is not None), default=None)
    waiting, out = {}, {}

    def settle(start, end, status):
        since = start[4]
        if since is not None and (end if end is not None else clock) - since > limit:
            image = start[3]
            out[start[0]] = (image[0], image[1], image[2], image[3], since, end, status)

    for row in sorted({r[0]: r for r in rows}.values(), key=lambda r: r[0]):
        _, op, before, after, ts = row
        key = after[0] if after and after[0] is not None else before[0] if before else None
        if key is None:
            continue
        if op in ("c", "r", "u") and after and after[5] == "PENDING":
            waiting.setdefault(key, row)
        elif (op == "d" or after and after[5] != "PENDING") and key in waiting:
            settle(waiting.pop(key), ts, None if op == "d" else after[5])
    for start in waiting.values():
        settle(start, None, None)
    return out


def found(df):
    ms = lambda name: F.unix_millis(name).alias(name)
    rows = df.select("seq", "transaction_id", "customer_id", "merchant_id", "amount", ms("waiting_since"), ms("overdue_at"), ms("ended_at"), "ended_status").collect()
    assert len({r.seq for r in rows}) == len(rows)
    assert all(r.overdue_at == r.waiting_since + overdue.LIMIT_MS for r in rows)
    return {r.seq: (r.transaction_id, r.customer_id, r.merchant_id, r.amount, r.waiting_since, r.ended_at, r.ended_status) for r in rows}


@pytest.fixture(scope="module")
def log():
    """Payments that wait again and again; some changes lack images or ids, and some come twice."""
    pick = random.Random(5)
    rows = []
    for seq in range(400):
        key = pick.choice([None, *[f"t{i}" for i in range(40)]])
        status = lambda: pick.choice(["PENDING", "PENDING", "SUCCESS", "pending", None])
        old, new = image(key, 1, 10, "5.00", status(), 0), image(key, pick.randrange(9), None, f"{seq}.00", status(), 0)
        op = pick.choice("rcuuudx")
        rows.append((seq, op, None if op in "rc" else old, None if op == "d" or pick.random() < 0.05 else new, START + seq * MINUTE + pick.randrange(-20, 20) * MINUTE))
    return rows + rows[::6]


@pytest.mark.parametrize("shuffled", [False, True])
def test_any_split_into_batches_gives_the_same_alerts(spark, tmp_path, log, shuffled):
    """Batches in order of ``seq`` never withdraw an alert; shuffled ones may. The stream restarts in between."""
    rows = random.Random(1).sample(log, len(log)) if shuffled else sorted(log, key=lambda r: r[0])
    run, source = str(tmp_path / "run"), str(tmp_path / "source")
    for i in range(5):
        spark.createDataFrame(rows[i * 100 : (i + 1) * 100], TRANSACTION_CHANGES).coalesce(1).write.parquet(f"{source}/{i}")
        if i in (0, 3, 4):
            job = overdue.watch_payments(spark, stream_folder(spark, f"{source}/*", "transaction_changes", 1), run, compact_every=2)
            assert found(job.current()) == expected(rows[: (i + 1) * 100])
    sent = job.alerts.read()
    # Once when raised, and once more when closed.
    assert shuffled or sent.where("withdrawn").isEmpty()
    assert shuffled or sent.groupBy("seq", "ended").count().where("count > 1").isEmpty()
    # Some alerts were raised by the clock, before the payment's next change.
    assert shuffled or not sent.groupBy("seq").count().where("count = 2").isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alerts_of_the_stored_log(spark, scale):
    folder = os.path.join(data_root(), scale)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/transaction_changes.parquet").select("seq", "op", "before", "after", "ts_ms").collect()]
    assert found(overdue.overdue_payments_stream(spark, folder)) == expected(rows)


def test_an_empty_log_gives_no_alerts(spark, tmp_path):
    spark.createDataFrame([], TRANSACTION_CHANGES).write.parquet(f"{tmp_path}/transaction_changes.parquet")
    assert overdue.overdue_payments_stream(spark, str(tmp_path)).isEmpty()
