import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import messages as M
from ledgerline.schemas import MESSAGES
from ledgerline.sources import messages as msg
from tests import brute
from tests.conftest import data_root

SCALES = ["sf0.001", "odd"]


def _records(spark, tables_dir, topic):
    df = spark.read.parquet(os.path.join(tables_dir, "topic_messages.parquet")).where(F.col("topic") == topic)
    return {(r["partition"], r["offset"]): r["value"] for r in df.collect()}


@pytest.mark.parametrize("scale", SCALES)
def test_decode_messages_matches_rules(spark, scale):
    d = os.path.join(data_root(), scale)
    want = {k: brute.envelope_outcome(v) for k, v in _records(spark, d, M.TRANSACTIONS_TOPIC).items()}
    got = {(r["partition"], r["offset"]): r for r in M.decode_messages(spark, d).collect()}
    assert set(got) == set(want)
    for k, r in got.items():
        assert r["outcome"] == want[k], (k, r)
        if r["outcome"] == "error":
            assert r["error"]
        if r["outcome"] == "decoded":
            assert r["op"] in ("r", "c", "u", "d")
            assert (r["after"] is not None) == (r["op"] in ("r", "c", "u"))
            assert (r["before"] is not None) == (r["op"] in ("u", "d"))


@pytest.mark.parametrize("scale", SCALES)
def test_dead_letters_keep_raw_bytes(spark, scale):
    d = os.path.join(data_root(), scale)
    raw = _records(spark, d, M.TRANSACTIONS_TOPIC)
    bad = {k for k, v in raw.items() if brute.envelope_outcome(v) == "error"}
    rows = M.dead_letters(spark, d, now="2026-04-03 10:11:12.9").collect()
    assert {(r["partition"], r["offset"]) for r in rows} == bad
    for r in rows:
        assert bytes(r["raw_message"]) == bytes(raw[(r["partition"], r["offset"])])
        assert r["ingested_at"] == dt.datetime(2026, 4, 3, 10, 11, 12)
        assert r["source_table"] == "transactions" and r["error"]


@pytest.mark.parametrize("scale", SCALES)
def test_union_dead_letters_match_rules(spark, scale):
    d = os.path.join(data_root(), scale)
    want = set()
    for topic, spec, label in (
        (M.ENRICHED_TOPIC, brute.ENRICHED_VALUE, "kafka_enriched_transactions"),
        (M.REVENUE_TOPIC, brute.REVENUE_VALUE, "kafka_merchant_revenue_1min"),
    ):
        for (p, o), v in _records(spark, d, topic).items():
            if brute.value_outcome(v, spec) == "error":
                want.add((label, topic, p, o))
    rows = M.union_dead_letters(spark, d).collect()
    got = [(r["source_table"], r["topic"], r["partition"], r["offset"]) for r in rows]
    assert len(got) == len(set(got))
    assert set(got) == want


def test_every_record_is_exactly_one_outcome(spark):
    # Made-up records for the test: broken syntax, wrong types, an empty
    # object, an empty value, bad UTF-8 and a tombstone.
    good = b'{"op": "c", "ts_ms": 5, "before": null, "after": {"transaction_id": "t1", "amount": "12.50", "customer_id": 3}}'
    rows = [
        (b"k", good, 0),
        (b"k", b'{"op": "c", "ts_ms": 5, "after": {"transaction_id": 7}}', 1),
        (b"k", b'{"op": "c", "ts_ms": "5", "after": {"transaction_id": "t"}}', 2),
        (b"k", b"{}", 3),
        (b"k", b"", 4),
        (b"k", b"\xff\xfe\x00garbage", 5),
        (b"k", b'{"op": "u", "ts_ms": 5', 6),
        (b"k", None, 7),
        (b"k", good + b"   ", 8),
        (b"k", b'{"op": "d", "ts_ms": 5, "before": {"transaction_id": "t", "amount": 12.5}}', 9),
        (b"k", b'{"op": "c", "ts_ms": 5, "before": [1, 2], "after": {"transaction_id": "t"}}', 10),
        (b"k", b'[1, 2]', 11),
    ]
    df = spark.createDataFrame(
        [(k, v, M.TRANSACTIONS_TOPIC, 0, o, dt.datetime(2026, 4, 1), 0) for k, v, o in rows], MESSAGES
    )
    out = {r["offset"]: r for r in msg.decode_envelopes(df, msg.TRANSACTION_IMAGE_FIELDS).collect()}
    for k, v, o in rows:
        assert out[o]["outcome"] == brute.envelope_outcome(v), (o, out[o])
    assert out[0]["after"]["amount"] == __import__("decimal").Decimal("12.50")
    assert out[0]["after"]["customer_id"] == 3
    assert out[10]["before"] is None and out[10]["outcome"] == "decoded"


def test_apply_defaults_fills_only_absent_currency(spark, tmp_path):
    # Made-up enriched records: currency absent, present as null, present.
    vals = [
        (b"t1", b'{"transaction_time": "2026-04-01 10:00:00.123", "amount": "5.00"}', 1),
        (b"t2", b'{"transaction_time": "2026-04-01 10:00:00.123", "currency": null}', 2),
        (b"t3", b'{"transaction_time": "2026-04-01 10:00:00.123", "currency": "USD"}', 3),
        (b"t4", b'{"amount": "5.00"}', 4),
    ]
    df = spark.createDataFrame([(k, v, M.ENRICHED_TOPIC, 0, o, dt.datetime(2026, 4, 1), 0) for k, v, o in vals], MESSAGES)
    folder = tmp_path / "tables"
    folder.mkdir()
    df.write.parquet(str(folder / "topic_messages.parquet"))
    out = {r["offset"]: r for r in M.apply_defaults(spark, str(folder), now="2026-04-02 00:00:00.5").collect()}
    assert set(out) == {1, 2, 3}
    assert out[1]["currency"] == "VND" and out[2]["currency"] is None and out[3]["currency"] == "USD"
    assert out[1]["transaction_id"] == "t1"
    assert out[1]["transaction_time"] == dt.datetime(2026, 4, 1, 10, 0, 0, 123000)
    assert out[1]["ingested_at"] == dt.datetime(2026, 4, 2)


def test_compact_log_keeps_last_record_per_key(spark):
    # Made-up records for the test: two keys over two partitions, a tombstone, a NULL key and a repeat.
    rows = [
        (b"a", b"1", "t", 0, 1),
        (b"a", b"2", "t", 0, 2),
        (b"a", None, "t", 0, 3),
        (b"b", b"1", "t", 0, 4),
        (b"b", b"1", "t", 1, 5),
        (None, b"x", "t", 0, 6),
        (b"b", b"1", "t", 0, 4),
    ]
    df = spark.createDataFrame([(k, v, t, p, o, dt.datetime(2026, 4, 1), 0) for k, v, t, p, o in rows], MESSAGES)
    from ledgerline.operators.versions import compact_log

    kept = sorted((bytes(r["key"]), r["partition"], r["offset"]) for r in compact_log(msg.distinct_records(df)).collect())
    assert kept == [(b"a", 0, 3), (b"b", 0, 4), (b"b", 1, 5)]
    dropped = sorted(r["offset"] for r in compact_log(msg.distinct_records(df), drop_tombstones=True).collect())
    assert dropped == [4, 5]


def test_upsert_messages_replay_to_enriched_view(spark):
    from ledgerline.plans import outputs, payments
    from tests.oracle import norm

    d = os.path.join(data_root(), "sf0.001")
    out = outputs.upsert_sink(spark, d)
    last = {}
    for r in sorted(out.collect(), key=lambda r: r["seq"]):
        last[bytes(r["key"]).decode()] = r["value"]
    want = {r["transaction_id"]: r for r in payments.enriched_transactions(spark, d).collect()}
    live = {k: v for k, v in last.items() if v is not None}
    assert set(live) == set(want)
    records = spark.createDataFrame(
        [(k.encode(), v, M.ENRICHED_TOPIC, 0, i, dt.datetime(2026, 4, 1), 0) for i, (k, v) in enumerate(live.items())], MESSAGES
    )
    decoded = M.decode_enriched(records).collect()
    assert all(r["outcome"] == "decoded" for r in decoded)
    for r in decoded:
        w = want[r["transaction_id"]]
        for c in w.asDict():
            assert norm(r[c]) == norm(w[c]), (c, r[c], w[c])


def test_append_messages_hold_window_key_and_values(spark):
    import json

    from ledgerline.plans import outputs, payments

    d = os.path.join(data_root(), "sf0.001")
    out = {(r["window_start"], r["merchant_id"]): r for r in outputs.append_sink(spark, d).collect()}
    rev = {(r["window_start"], r["merchant_id"]): r for r in payments.merchant_revenue_1min(spark, d).collect()}
    assert set(out) == set(rev)
    for k, r in out.items():
        key, value = json.loads(bytes(r["key"])), json.loads(bytes(r["value"]))
        assert set(key) == {"window_start", "merchant_id"} and key["merchant_id"] == k[1]
        assert key["window_start"] == k[0].strftime("%Y-%m-%d %H:%M:%S.000")
        assert value["total_revenue"] == str(rev[k]["total_revenue"]) and value["transaction_count"] == rev[k]["transaction_count"]
        assert set(value) == {"window_end", "merchant_name", "merchant_category", "total_revenue", "transaction_count"}
