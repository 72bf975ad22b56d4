import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.watermark import max_before, with_ranges
from ledgerline.plans import lateness, payments, reports, store
from ledgerline.functions.money import narrow_money
from tests.conftest import data_root
from tests.fixtures import D, hand_changes, write_tables

T10 = dt.datetime(2024, 1, 1, 10, 0)
T11 = dt.datetime(2024, 1, 1, 10, 1)


@pytest.fixture(scope="module")
def hand(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("hand")), hand_changes())


def _windows(df):
    return {(r["window_start"], r["merchant_id"]): (r["total_revenue"], r["transaction_count"]) for r in df.collect()}


def test_hand_enriched_rows(spark, hand):
    rows = {r["transaction_id"]: r for r in payments.enriched_transactions(spark, hand).collect()}
    assert set(rows) == {"t2", "t5", "t7", "t9"}
    t7 = rows["t7"]
    assert t7["customer_name"] is None and t7["merchant_name"] is None and t7["merchant_category"] is None
    # Event time is floored to milliseconds, never rounded.
    assert t7["transaction_time"] == dt.datetime(2024, 1, 1, 10, 0, 59, 999000)
    assert rows["t2"]["customer_name"] == "Binh" and rows["t2"]["merchant_category"] == "Food"


def test_hand_complete_revenue(spark, hand):
    want = {
        (T10, 10): (D("50.25"), 1),
        (T10, 20): (D("70.00"), 1),
        (T10, 99): (D("5.00"), 1),
        (T11, 10): (D("10.00"), 1),
    }
    assert _windows(payments.merchant_revenue_1min(spark, hand)) == want
    assert _windows(payments.signed_revenue(spark, hand)) == want


def test_hand_on_time_revenue(spark, hand):
    want = {(T10, 10): (D("150.25"), 2), (T10, 99): (D("5.00"), 1), (T11, 10): (D("10.00"), 1)}
    assert _windows(lateness.on_time_revenue(spark, hand)) == want
    late = {r["seq"] for r in lateness.late_changes_report(spark, hand).collect()}
    assert late == {13, 14}


def test_signed_revenue_ignores_repeated_changes(spark, tmp_path):
    rows = hand_changes()
    doubled = write_tables(spark, str(tmp_path / "t"), rows + rows[2:9])
    hand = write_tables(spark, str(tmp_path / "h"), rows)
    assert _windows(payments.signed_revenue(spark, doubled)) == _windows(payments.signed_revenue(spark, hand))
    assert _windows(lateness.on_time_revenue(spark, doubled)) == _windows(lateness.on_time_revenue(spark, hand))


def test_signed_equals_state_based_on_clean_log(spark):
    d = os.path.join(data_root(), "sf0.001")
    assert _windows(payments.signed_revenue(spark, d)) == _windows(payments.merchant_revenue_1min(spark, d))


def test_narrow_money_fails_loudly(spark):
    fits = spark.createDataFrame([(D("9999999999999.99"),), (D("-9999999999999.99"),)], "x decimal(25,2)")
    assert sorted(r[0] for r in fits.select(narrow_money("x")).collect()) == [D("-9999999999999.99"), D("9999999999999.99")]
    too_big = spark.createDataFrame([(D("1.00"),), (D("10000000000000.00"),)], "x decimal(25,2)")
    with pytest.raises(Exception, match="does not fit"):
        too_big.select(narrow_money("x")).collect()


def test_running_max_over_several_ranges(spark):
    import random

    rnd = random.Random(3)
    rows = [(s, rnd.randint(0, 10_000) if s % 7 else None) for s in rnd.sample(range(1, 100_000), 3000)]
    rows += [(rows[5][0], rows[5][1])]  # a repeated seq sees neither copy
    df = spark.createDataFrame(rows, "seq long, v long")
    got = {(r["seq"], r["v"]): r["m"] for r in max_before(df, "seq", "v", "m", rows_per_range=200).collect()}
    ordered = sorted(set(rows))
    best, seen = None, {}
    i = 0
    while i < len(ordered):
        j = i
        while j < len(ordered) and ordered[j][0] == ordered[i][0]:
            seen[ordered[j]] = best
            j += 1
        for k in range(i, j):
            if ordered[k][1] is not None:
                best = ordered[k][1] if best is None else max(best, ordered[k][1])
        i = j
    assert got == seen


def test_latest_transactions_is_idempotent(spark, tmp_path):
    d = os.path.join(data_root(), "odd")
    first = store.latest_payments(spark.read.parquet(f"{d}/enriched_store.parquet"))
    path = str(tmp_path / "once")
    first.write.parquet(path)
    again = store.latest_payments(spark.read.parquet(path).unionByName(spark.read.parquet(path)))
    key = lambda r: r["transaction_id"]
    assert sorted(first.collect(), key=key) == sorted(again.collect(), key=key)


def test_one_outlying_place_does_not_fill_a_range(spark):
    rows = [(i, i % 97) for i in range(4_000)] + [(2**62, 5), (2**62 + 1, 6)]
    df = spark.createDataFrame(rows, "seq long, v long").repartition(8)
    sizes = [r[1] for r in with_ranges(df, "seq", "v", rows_per_range=500).groupBy("_range").count().collect()]
    assert sum(sizes) == len(rows) and max(sizes) <= 1_000
    found = {r.seq: r.m for r in max_before(df, "seq", "v", "m", rows_per_range=500).collect()}
    assert all(found[i] == (max(range(min(i, 97))) if i else None) for i in range(4_000)) and found[2**62 + 1] == 96


def test_apply_update_confirms_every_pending_payment(spark):
    d = os.path.join(data_root(), "sf0.001")
    ups = payments.apply_update(spark, d, now_us=1_800_000_000_000_000)
    current = payments.current_state(spark, d)
    pending = {r["transaction_id"] for r in current.where("status = 'PENDING'").collect()}
    rows = ups.collect()
    assert {r["transaction_id"] for r in rows} == pending
    for r in rows:
        assert r["after"]["status"] == "SUCCESS" and r["after"]["updated_at"] == 1_800_000_000_000_000
        assert r["after"]["transaction_time"] == r["before"]["transaction_time"]
        assert r["before"]["status"] == "PENDING"


def test_sample_matching_is_repeatable_and_pending(spark):
    d = os.path.join(data_root(), "sf0.001")
    a = [r["transaction_id"] for r in payments.sample_pending(spark, d, k=5, seed=11).collect()]
    b = [r["transaction_id"] for r in payments.sample_pending(spark, d, k=5, seed=11).collect()]
    c = [r["transaction_id"] for r in payments.sample_pending(spark, d, k=5, seed=12).collect()]
    pending = {r["transaction_id"] for r in payments.current_state(spark, d).where("status = 'PENDING'").collect()}
    assert a == b and len(set(a)) == 5 and set(a) <= pending and set(c) <= pending
    assert len(payments.sample_pending(spark, d, k=10**6, seed=1).collect()) == len(pending)


def test_approx_distinct_payers_within_tolerance(spark):
    d = os.path.join(data_root(), "sf0.01")
    got = {(r["hour_start"], r["merchant_id"]): r["payers"] for r in reports.approx_distinct_payers(spark, d).collect()}
    valid = payments.valid_transactions(spark, d).where("customer_id IS NOT NULL")
    from ledgerline.functions.time import event_time, hour_start

    exact = valid.groupBy(hour_start(event_time("transaction_time")).alias("h"), "merchant_id").agg(F.countDistinct("customer_id").alias("n"))
    want = {(r["h"], r["merchant_id"]): r["n"] for r in exact.collect()}
    assert set(got) == set(want)
    for k, n in want.items():
        assert got[k] >= 1 and abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_latency_quantiles_within_rank_bounds(spark):
    d = os.path.join(data_root(), "sf0.01")
    conf = reports.confirmations(payments.changes_table(spark, d)).where("delay IS NOT NULL")
    delays = {}
    for r in conf.collect():
        delays.setdefault(r["merchant_id"], []).append(r["delay"])
    for r in reports.approx_latency_quantiles(spark, d).collect():
        xs = sorted(delays.get(r["merchant_id"], []))
        n = len(xs)
        assert r["confirmed"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert xs[lo - 1] <= r[col] <= xs[hi - 1], (r, q)


def test_heavy_hitters(spark):
    d = os.path.join(data_root(), "sf0.01")
    valid = payments.valid_transactions(spark, d)
    total = valid.count()
    exact = {r["merchant_id"]: r["count"] / total for r in valid.groupBy("merchant_id").count().collect()}
    got = {r["merchant_id"]: r["share"] for r in reports.heavy_hitter_merchants(spark, d).collect()}
    for m, share in exact.items():
        if share >= 0.05:
            assert m in got and abs(got[m] - share) <= 0.005
        if share < 0.04:
            assert m not in got


def test_quarantine_passes_only_clean_changes(spark, tmp_path):
    d = os.path.join(data_root(), "odd")
    changes = payments.changes_table(spark, d)
    clean = payments.quarantine_changes(changes, str(tmp_path / "q"))
    bad = {r["seq"] for r in payments.validate_changes(spark, d).collect()}
    clean_seqs = {r["seq"] for r in clean.select("seq").collect()}
    assert not (bad & clean_seqs)
    assert clean_seqs | bad == {r["seq"] for r in changes.select("seq").collect()}


def test_ensure_tables_creates_once(spark, tmp_path):
    from ledgerline.schemas import DEAD_LETTERS, ENRICHED
    from ledgerline.sinks import ensure_tables

    tables = {"enriched_transactions": ENRICHED, "dead_letters": DEAD_LETTERS}
    first = ensure_tables(spark, "serving_test", tables, str(tmp_path / "serving"))
    again = ensure_tables(spark, "serving_test", tables, str(tmp_path / "serving"))
    assert first == again == ["dead_letters", "enriched_transactions"]
    assert spark.table("serving_test.enriched_transactions").count() == 0


def test_read_evolving_fills_missing_fields(spark, tmp_path):
    from pyspark.sql import types as T

    from ledgerline.sources.tables import read_evolving

    old = T.StructType([T.StructField("seq", T.LongType()), T.StructField("after", T.StructType([T.StructField("a", T.LongType())]))])
    new = T.StructType(
        [T.StructField("seq", T.LongType()), T.StructField("after", T.StructType([T.StructField("a", T.LongType()), T.StructField("c", T.StringType())]))]
    )
    spark.createDataFrame([(1, (5,)), (2, None)], old).write.parquet(str(tmp_path / "v1"))
    spark.createDataFrame([(3, (6, "x"))], new).write.parquet(str(tmp_path / "v2"))
    rows = sorted(read_evolving(spark, [str(tmp_path / "v1"), str(tmp_path / "v2")], new).collect())
    assert [(r["seq"], r["after"] and tuple(r["after"])) for r in rows] == [(1, (5, None)), (2, None), (3, (6, "x"))]


def test_retention_boundaries(spark, tmp_path):
    from ledgerline.plans.messages import dead_letter_retention, store_dead_letters
    from ledgerline.schemas import DEAD_LETTERS

    now = dt.datetime(2026, 4, 3)
    rows = [
        (now - dt.timedelta(days=30) + dt.timedelta(seconds=1), "s", "t", 0, 1, "e", b"x"),
        (now - dt.timedelta(days=30), "s", "t", 0, 2, "e", b"x"),
        (now - dt.timedelta(days=45), "s", "t", 0, 3, "e", b"x"),
        (now, "s", "t", 0, 4, "e", b"x"),
    ]
    letters = spark.createDataFrame(rows, DEAD_LETTERS)
    months = lambda: sorted(r[0] for r in spark.sql("SHOW PARTITIONS test_letters").collect())
    store_dead_letters(letters.where("offset < 4"), "test_letters", str(tmp_path / "dlq"), "old")
    for _ in range(2):
        stored = store_dead_letters(letters.where("offset = 4"), "test_letters", str(tmp_path / "dlq"), "new")
        assert stored.count() == 4
    assert months() == ["load=new/year=2026/month=4", "load=old/year=2026/month=2", "load=old/year=2026/month=3"]
    april = spark.table("test_letters").where("month = 4").inputFiles()
    for _ in range(2):
        kept = dead_letter_retention(spark, "test_letters", "2026-04-03 00:00:00")
        assert sorted(r["offset"] for r in kept.collect()) == [1, 4]
        # February left the table, March is written anew, April keeps its file.
        assert months() == ["load=new/year=2026/month=4", "load=old/year=2026/month=3"]
        assert spark.table("test_letters").where("month = 4").inputFiles() == april
    spark.sql("DROP TABLE test_letters")


def test_jdbc_dimension_read_in_key_ranges(spark):
    # An in-memory database inside this process's JVM; no port is opened.
    from ledgerline.sources.tables import read_jdbc_dimension

    url = "jdbc:derby:memory:dims;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    d = os.path.join(data_root(), "sf0.001")
    merchants = spark.read.parquet(f"{d}/merchants.parquet").select("merchant_id", "merchant_name", "category")
    merchants.write.mode("overwrite").jdbc(url, "MERCHANTS", properties=props)
    back = read_jdbc_dimension(spark, url, "MERCHANTS", "merchant_id", 0, 20, 4, props)
    assert back.rdd.getNumPartitions() == 4
    key = lambda r: r["merchant_id"]
    assert sorted(back.collect(), key=key) == sorted(merchants.collect(), key=key)
