"""A small hand-made change log with written-out results, and helpers to build tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

from pyspark.sql import SparkSession

from ledgerline.schemas import CUSTOMERS, MERCHANTS, TRANSACTION_CHANGES

D = decimal.Decimal
BASE_US = int(dt.datetime(2024, 1, 1, 10, 0, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def micros(seconds: float) -> int:
    return BASE_US + round(seconds * 1_000_000)


def image(tid, customer, merchant, amount, status, seconds, updated=None):
    t = micros(seconds)
    return (tid, customer, merchant, D(amount), "VND", status, "CASH", t, updated if updated is not None else t)


# (seq, op, id, customer, merchant, amount, status before, status after, event seconds after 10:00)
HAND_EVENTS = [
    (1, "r", "t1", 1, 10, "100.00", None, "SUCCESS", 0),
    (2, "c", "t2", 2, 10, "50.25", None, "PENDING", 10),
    (3, "u", "t2", 2, 10, "50.25", "PENDING", "SUCCESS", 10),
    (4, "c", "t3", 1, 20, "-20.00", None, "SUCCESS", 20),
    (5, "c", "t4", 1, 20, "30.00", None, "ERROR_SYSTEM", 25),
    (6, "c", "t5", 2, 20, "70.00", None, "PENDING", 30),
    (7, "c", "t6", 1, 10, "40.00", None, "SUCCESS", 40),
    (8, "u", "t6", 1, 10, "40.00", "SUCCESS", "REFUNDED", 40),
    (9, "c", "t7", 9, 99, "5.00", None, "SUCCESS", 59.999999),
    (10, "c", "t8", 1, 10, "0.00", None, "SUCCESS", 60),
    (11, "c", "t9", 2, 10, "10.00", None, "SUCCESS", 60),
    (12, "c", "t10", 1, 20, "8.00", None, "PENDING", 66),
    (13, "u", "t5", 2, 20, "70.00", "PENDING", "SUCCESS", 30),
    (14, "d", "t1", 1, 10, "100.00", "SUCCESS", None, 0),
]


def hand_changes():
    rows = []
    for seq, op, tid, cust, merch, amount, before, after, sec in HAND_EVENTS:
        b = image(tid, cust, merch, amount, before, sec) if before else None
        a = image(tid, cust, merch, amount, after, sec) if after else None
        rows.append((seq, op, b, a, 1_704_103_200_000 + seq))
    return rows


def write_tables(spark: SparkSession, folder: str, changes, customers=None, merchants=None) -> str:
    """Write a folder of tables the jobs can read."""
    os.makedirs(folder, exist_ok=True)
    created = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    customers = customers if customers is not None else [(1, "An", "a@x", "Hanoi", created), (2, "Binh", "b@x", "Hue", created)]
    merchants = merchants if merchants is not None else [(10, "Cafe", "Food", created), (20, "Volt", "Electronics", created)]
    spark.createDataFrame(changes, TRANSACTION_CHANGES).write.mode("overwrite").parquet(f"{folder}/transaction_changes.parquet")
    spark.createDataFrame(customers, CUSTOMERS).write.mode("overwrite").parquet(f"{folder}/customers.parquet")
    spark.createDataFrame(merchants, MERCHANTS).write.mode("overwrite").parquet(f"{folder}/merchants.parquet")
    return folder
