"""The stream of output records against a plain-Python fold of the change topic."""

import datetime as dt
import json
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.plans.messages import ENRICHED_TOPIC, REVENUE_TOPIC, TRANSACTIONS_TOPIC
from ledgerline.sources.tables import stream_folder
from ledgerline.streaming import output_topics
from tests import brute
from tests.conftest import data_root


def _time(micros):
    if micros is None:
        return None
    at = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=micros // 1000)
    return at.strftime("%Y-%m-%d %H:%M:%S.") + f"{at.microsecond // 1000:03d}"


def _json(**fields):
    return json.dumps(fields, ensure_ascii=False, separators=(",", ":")).encode()


def expected(spark, folder):
    """The last record of each key: (topic, key) -> value."""
    current = {}
    for r in sorted(spark.read.parquet(f"{folder}/topic_messages.parquet").where(F.col("topic") == TRANSACTIONS_TOPIC).collect(), key=lambda r: r["offset"]):
        if brute.envelope_outcome(r["value"], timed=False) == "decoded":
            envelope = json.loads(bytes(r["value"]))
            gone = envelope["op"] == "d"
            current[(envelope["before"] if gone else envelope["after"])["transaction_id"]] = None if gone else envelope["after"]
    customers = {r["customer_id"]: r for r in spark.read.parquet(f"{folder}/customers.parquet").collect()}
    merchants = {r["merchant_id"]: r for r in spark.read.parquet(f"{folder}/merchants.parquet").collect()}
    out, minutes = {}, defaultdict(list)
    for tid, p in current.items():
        if not p or p.get("status") != "SUCCESS" or p.get("amount") is None or Decimal(p["amount"]) <= 0:
            continue
        customer, merchant = customers.get(p.get("customer_id")), merchants.get(p.get("merchant_id"))
        name, category = (merchant["merchant_name"], merchant["category"]) if merchant else (None, None)
        out[ENRICHED_TOPIC, tid.encode()] = _json(
            customer_id=p.get("customer_id"), customer_name=customer and customer["full_name"], customer_city=customer and customer["city"],
            merchant_id=p.get("merchant_id"), merchant_name=name, merchant_category=category, amount=f"{Decimal(p['amount']):.2f}",
            currency=p.get("currency"), status=p["status"], payment_method=p.get("payment_method"), transaction_time=_time(p.get("transaction_time")),
        )
        minute = None if p.get("transaction_time") is None else p["transaction_time"] // 60_000_000 * 60_000_000
        minutes[minute, p.get("merchant_id"), name, category].append(Decimal(p["amount"]))
    for (minute, merchant, name, category), amounts in minutes.items():
        end = None if minute is None else minute + 60_000_000
        out[REVENUE_TOPIC, _json(window_start=_time(minute), merchant_id=merchant)] = _json(
            window_end=_time(end), merchant_name=name, merchant_category=category, total_revenue=f"{sum(amounts):.2f}", transaction_count=len(amounts)
        )
    return out


def found(df):
    rows = df.collect()
    out = {(r["topic"], bytes(r["key"])): bytes(r["value"]) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_last_records_equal_a_plain_fold(spark, scale):
    folder = os.path.join(data_root(), scale)
    want = expected(spark, folder)
    assert {topic for topic, _ in want} == {ENRICHED_TOPIC, REVENUE_TOPIC}
    assert found(output_topics.output_topics_stream_job(spark, folder)) == want


def test_batches_restarts_and_records_read_again_do_not_matter(spark, sf_medium, tmp_path):
    """Records arrive out of order over many batches, some twice; the stream stops, resumes, and then runs on."""
    records = spark.read.parquet(f"{sf_medium}/topic_messages.parquet")
    part = F.pmod(F.xxhash64("offset"), F.lit(4))
    land = lambda i, name: records.where(part == i).coalesce(1).write.parquet(f"{tmp_path}/in/{name}")
    source = lambda: stream_folder(spark, f"{tmp_path}/in/*", "topic_messages", 1)
    run = f"{tmp_path}/run"
    land(2, "a"), land(0, "b")
    output_topics.output_topics_stream_job(spark, sf_medium, run, source())
    land(0, "b-again"), land(3, "c")
    output_topics.output_topics_stream_job(spark, sf_medium, run, source())
    sent = []
    job = output_topics.OutputTopics(spark, run, sf_medium, publish=lambda batch: sent.append(batch.count()), compact_every=2)
    query = output_topics.start_output_topics(job, source(), f"{run}/checkpoint", every="1 second")
    try:
        land(1, "d")
        query.processAllAvailable()
        land(2, "a-again")
        query.processAllAvailable()
    finally:
        query.stop()
    assert len(sent) == 2 and sent[0] > 0 and sent[1] == 0
    assert found(job.published()) == expected(spark, sf_medium)
    withdrawn = job.log.read().where("value IS NULL").select("topic").distinct().count()
    assert withdrawn == 2
    letters = job.dead_letters()
    assert letters.count() == letters.select("offset").distinct().count() > 0
