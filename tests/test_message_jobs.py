"""Message-topic jobs against plain-Python versions over the same records."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import fraud, messages as M, payments, store
from tests import brute
from tests.conftest import data_root
from tests.oracle import norm

SCALES = ["sf0.001", "odd"]


def _distinct_records(spark, d):
    rows = spark.read.parquet(f"{d}/topic_messages.parquet").collect()
    out = {}
    for r in rows:
        out[(r["topic"], r["partition"], r["offset"])] = r
    return out


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


@pytest.mark.parametrize("scale", SCALES)
def test_route_changes_keeps_captured_topics(spark, scale):
    d = os.path.join(data_root(), scale)
    raw = spark.read.parquet(f"{d}/topic_messages.parquet").collect()
    allowed = {"streaming.public.transactions", "streaming.public.customers", "streaming.public.merchants"}
    want = sorted(repr((r["topic"].split(".")[-1], bytes(r["key"] or b""), bytes(r["value"] or b""), r["topic"], r["partition"], r["offset"])) for r in raw if r["topic"] in allowed)
    got = sorted(repr((r["table_name"], bytes(r["key"] or b""), bytes(r["value"] or b""), r["topic"], r["partition"], r["offset"])) for r in M.route_changes(spark, d).collect())
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_expire_rows_keeps_fresh_revenue_records(spark, scale):
    d = os.path.join(data_root(), scale)
    now = dt.datetime(2026, 4, 8)
    raw = spark.read.parquet(f"{d}/topic_messages.parquet").collect()
    keep = [r for r in raw if r["topic"] != M.REVENUE_TOPIC or _utc(r["timestamp"]) + dt.timedelta(days=7) > now]
    got = M.expire_rows(spark, d, now="2026-04-08 00:00:00").collect()
    key = lambda r: (r["topic"], r["partition"], r["offset"], bytes(r["value"] or b""))
    assert sorted(map(key, got)) == sorted(map(key, keep))
    assert len(keep) < len(raw)


@pytest.mark.parametrize("scale", SCALES)
def test_serving_ingest_reads_latest_decoded_value_per_key(spark, scale):
    d = os.path.join(data_root(), scale)
    last = {}
    for (topic, p, o), r in sorted(_distinct_records(spark, d).items(), key=lambda kv: kv[0][2]):
        if topic != M.ENRICHED_TOPIC:
            continue
        outcome = brute.value_outcome(r["value"], brute.ENRICHED_VALUE)
        key = None if r["key"] is None else bytes(r["key"]).decode()
        last[key] = json.loads(bytes(r["value"])) if outcome == "decoded" else None
    want = {k: v for k, v in last.items() if v is not None}
    got = {r["transaction_id"]: r for r in M.serving_ingest_job(spark, d).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k]["merchant_id"] == v.get("merchant_id") and got[k]["customer_name"] == v.get("customer_name")
        assert str(got[k]["amount"]) == v["amount"] if v.get("amount") is not None else got[k]["amount"] is None


def test_serving_loads_add_up_and_repeat_without_effect(spark, tmp_path):
    d = os.path.join(data_root(), SCALES[0])
    records, now = M.messages_table(spark, d), F.lit("2026-04-03").cast("timestamp_ntz")
    whole = M.serving_ingest(records, f"{tmp_path}/whole", now).collect()
    M.serving_ingest(records.where("offset % 2 = 0"), f"{tmp_path}/parts", now, "even")
    for _ in range(2):
        parts = M.serving_ingest(records.where("offset % 2 = 1"), f"{tmp_path}/parts", now, "odd").collect()
    assert whole and sorted(map(str, parts)) == sorted(map(str, whole))
    for table in ("dead_letters", "enriched", "revenue"):
        assert spark.read.parquet(f"{tmp_path}/parts/{table}").count() == spark.read.parquet(f"{tmp_path}/whole/{table}").count()


def test_an_unreadable_newest_record_hides_the_payment(spark, tmp_path):
    """Records made up for this test: the second value of payment b is broken."""
    good = '{"customer_id":1,"customer_name":"A","customer_city":"B","merchant_id":1,"merchant_name":"C","merchant_category":"D","amount":"1.00","currency":"VND","status":"SUCCESS","payment_method":"CASH","transaction_time":"2026-03-31 00:00:00.000"}'
    rows = spark.createDataFrame([("a", good, 0), ("b", good, 1), ("b", "{", 2)], "k string, v string, offset long")
    records = rows.selectExpr("cast(k AS binary) key", "cast(v AS binary) value", f"'{M.ENRICHED_TOPIC}' topic", "0 partition", "offset", "timestamp'2026-03-31 00:00:00' timestamp", "0 timestampType")
    found = M.serving_ingest(records, str(tmp_path), F.lit("2026-04-03").cast("timestamp_ntz"))
    assert [r["transaction_id"] for r in found.collect()] == ["a"]


@pytest.mark.parametrize("scale", SCALES)
def test_customer_dimension_from_messages(spark, scale):
    d = os.path.join(data_root(), scale)
    table = {r["customer_id"]: (r["full_name"], r["email"], r["city"], _utc(r["created_at"]) if r["created_at"] else None)
             for r in spark.read.parquet(f"{d}/customers.parquet").collect()}
    records = [r for (t, _, _), r in _distinct_records(spark, d).items() if t == M.CUSTOMERS_TOPIC]
    for r in sorted(records, key=lambda r: r["offset"]):
        env = brute.parse(r["value"])
        if env is None or env.get("op") not in ("r", "c", "u", "d"):
            continue
        img = env.get("before") if env["op"] == "d" else env.get("after")
        if not isinstance(img, dict) or not brute.field_ok(img.get("customer_id"), "int!"):
            continue
        if env["op"] == "d":
            table.pop(img["customer_id"], None)
        else:
            created = img.get("created_at")
            when = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=created) if isinstance(created, int) else None
            table[img["customer_id"]] = (img.get("full_name"), img.get("email"), img.get("city"), when)
    got = {r["customer_id"]: (r["full_name"], r["email"], r["city"], _utc(r["created_at"]) if r["created_at"] else None)
           for r in M.customer_dimension_from_messages(spark, d).collect()}
    assert got == table


@pytest.mark.parametrize("scale", SCALES)
def test_dead_letter_retention_job(spark, scale):
    d = os.path.join(data_root(), scale)
    now = dt.datetime(2026, 4, 3)
    history = [(_utc(r["ingested_at"]), r["offset"]) for r in spark.read.parquet(f"{d}/dlq_history.parquet").collect()]
    new = [
        (now, o)
        for (t, _, o), r in _distinct_records(spark, d).items()
        if (t == M.ENRICHED_TOPIC and brute.value_outcome(r["value"], brute.ENRICHED_VALUE) == "error")
        or (t == M.REVENUE_TOPIC and brute.value_outcome(r["value"], brute.REVENUE_VALUE) == "error")
    ]
    want = sorted((a, o) for a, o in history + new if a + dt.timedelta(days=30) > now)
    got = sorted((r["ingested_at"], r["offset"]) for r in M.dead_letter_retention_job(spark, d, now="2026-04-03 00:00:00").collect())
    assert got == want


def test_preview_returns_input_rows(spark):
    d = os.path.join(data_root(), "odd")
    rows = store.preview(spark, d).collect()
    everything = {tuple(norm(x) for x in r) for r in spark.read.parquet(f"{d}/enriched_store.parquet").collect()}
    assert len(rows) == 10 and all(tuple(norm(x) for x in r) in everything for r in rows)


def test_fraud_scores_cover_valid_payments(spark):
    d = os.path.join(data_root(), "sf0.01")
    scores = fraud.suspicious_payment_scores(spark, d).collect()
    valid = {r["transaction_id"] for r in payments.valid_transactions(spark, d).collect()}
    assert sorted(r["transaction_id"] for r in scores) == sorted(valid)
    assert all(0.0 <= r["score"] < 1.0 and r["flagged"] == (r["score"] >= fraud.FLAG_SCORE) for r in scores)
    assert any(r["flagged"] for r in scores) and not all(r["flagged"] for r in scores)


@pytest.mark.parametrize("scale", SCALES)
def test_dead_letter_reasons_count_every_failure(spark, scale):
    d = os.path.join(data_root(), scale)
    want = {}
    for (t, _, _), r in _distinct_records(spark, d).items():
        if t == M.TRANSACTIONS_TOPIC:
            bad = brute.envelope_outcome(r["value"]) == "error"
        elif t == M.ENRICHED_TOPIC:
            bad = brute.value_outcome(r["value"], brute.ENRICHED_VALUE) == "error"
        elif t == M.REVENUE_TOPIC:
            bad = brute.value_outcome(r["value"], brute.REVENUE_VALUE) == "error"
        else:
            bad = False
        if bad:
            want[t] = want.get(t, 0) + 1
    got = {}
    for r in M.dead_letter_reasons(spark, d).collect():
        assert r["reason"] and r["first_offset"] <= r["last_offset"]
        got[r["topic"]] = got.get(r["topic"], 0) + r["records"]
    assert got == want


def test_backdated_inserts_are_flagged_in_fraud_features(spark):
    from ledgerline.plans import reports

    d = os.path.join(data_root(), "sf0.01")
    late = {r["transaction_id"] for r in reports.backdated_inserts(spark, d).collect()}
    scores = {r["transaction_id"]: r["backdated"] for r in fraud.suspicious_payment_scores(spark, d).collect()}
    assert late, "the tables hold back-dated inserts"
    assert all(scores[t] for t in late if t in scores)


def test_fraud_scores_find_frauds_they_have_not_seen(spark):
    d = os.path.join(data_root(), "sf0.1")
    tables = [spark.read.parquet(f"{d}/{name}.parquet") for name in ("transaction_changes", "customers", "merchants", "fraud_reviews")]
    held_out = F.pmod(F.crc32(F.col("transaction_id").cast("binary")), F.lit(2)) == 0
    scores = fraud.score_payments(*tables[:3], tables[3].where(~held_out))
    seen = scores.join(tables[3].where(held_out), "transaction_id").groupBy("is_fraud").agg(F.count("*").alias("n"), F.count_if("flagged").alias("flagged")).collect()
    n, flagged = ({r["is_fraud"]: r[c] for r in seen} for c in ("n", "flagged"))
    assert flagged[True] >= 0.3 * n[True]
    assert flagged[True] >= 0.2 * (flagged[True] + flagged[False])


def test_the_share_of_flagged_payments_does_not_grow_with_traffic(spark):
    shares = [fraud.suspicious_payment_scores(spark, os.path.join(data_root(), s)).agg(F.avg(F.col("flagged").cast("int"))).first()[0] for s in ("sf0.01", "sf0.1")]
    assert all(0.005 < s < 0.1 for s in shares)
