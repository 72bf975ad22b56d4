"""Plan properties the jobs rely on at scale: pruning, pushdown and join strategy."""

import os

from pyspark.sql import functions as F

from ledgerline.plans import archive, payments, store
from tests.conftest import data_root


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_revenue_reads_only_needed_fields_and_broadcasts_merchants(spark):
    d = os.path.join(data_root(), "sf0.001")
    plan = _plan(payments.merchant_revenue_1min(spark, d))
    # Only the key of the old image is read: nested column pruning reaches the scan.
    assert "before:struct<transaction_id:string>" in plan
    assert "BroadcastHashJoin" in plan


def test_month_filter_reads_one_partition(spark):
    d = os.path.join(data_root(), "sf0.001")
    written = store.write_monthly(spark, d)
    months = sorted({r["year_month"] for r in written.select("year_month").distinct().collect()})
    assert len(months) >= 2
    one = written.where(F.col("year_month") == months[0])
    plan = _plan(one)
    # The filter is applied to partition folders, not to rows read from every month.
    assert "PartitionFilters: [isnotnull(year_month" in plan and f"= {months[0]})" in plan
    assert one.count() == written.where(F.col("year_month") == months[0]).count()


def test_replay_reads_only_days_up_to_the_last(spark, tmp_path):
    d = os.path.join(data_root(), "sf0.001")
    target = str(tmp_path / "archive")
    archive.archive_changes(payments.changes_table(spark, d), target)
    days = sorted({(r["year"], r["month"], r["day"]) for r in archive.read_archive(spark, target).select(*archive.PARTS).distinct().collect()})
    assert len(days) >= 2
    y, m, dd = days[0]
    first = archive.read_archive(spark, target, f"{y:04d}-{m:02d}-{dd:02d}")
    plan = _plan(first)
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
    got = {(r["year"], r["month"], r["day"]) for r in first.select(*archive.PARTS).distinct().collect()}
    assert got == {days[0]}


def test_rewriting_an_archive_replaces_days(spark, tmp_path):
    d = os.path.join(data_root(), "sf0.001")
    target = str(tmp_path / "archive")
    changes = payments.changes_table(spark, d)
    archive.archive_changes(changes, target)
    archive.archive_changes(changes, target)
    assert archive.read_archive(spark, target).count() == changes.count()


def test_rewriting_months_replaces_them(spark, tmp_path):
    d = os.path.join(data_root(), "sf0.001")
    revenue = spark.read.parquet(f"{d}/revenue_store.parquet")
    target = str(tmp_path / "monthly")
    store.store_monthly(revenue, target, "window_start", ["window_start", "merchant_id"])
    again = store.store_monthly(revenue, target, "window_start", ["window_start", "merchant_id"])
    assert again.count() == revenue.count()
    # Files come out in key order inside each month.
    first_file = sorted(again.inputFiles())[0]
    keys = [(r["window_start"], r["merchant_id"]) for r in spark.read.parquet(first_file).collect()]
    assert keys == sorted(keys)


def test_serving_tables_build_and_rebuild(spark, tmp_path):
    from ledgerline.plans.pipeline import build_serving_tables

    d = os.path.join(data_root(), "sf0.001")
    target = str(tmp_path / "serving")
    first = {r["table_name"]: r["row_count"] for r in build_serving_tables(spark, d, target, now="2026-04-03 00:00:00").collect()}
    again = {r["table_name"]: r["row_count"] for r in build_serving_tables(spark, d, target, now="2026-04-03 00:00:00").collect()}
    assert first == again
    assert first["enriched_transactions"] == payments.enriched_transactions(spark, d).count()
    assert first["merchant_revenue_1min"] == payments.merchant_revenue_1min(spark, d).count()
    assert first["dead_letters"] > 0


def test_command_line_runner_writes_a_job_result(spark, tmp_path):
    from ledgerline.run import main, resolve

    d = os.path.join(data_root(), "sf0.001")
    out = str(tmp_path / "counts")
    main(["plans.payments.table_counts", d, "--out", out])
    got = {r["table_name"]: r["row_count"] for r in spark.read.parquet(out).collect()}
    want = {r["table_name"]: r["row_count"] for r in payments.table_counts(spark, d).collect()}
    assert got == want
    assert resolve("plans.lateness.on_time_revenue").__name__ == "on_time_revenue"


def test_a_shuffled_lookup_keeps_rows_without_a_key(spark):
    from ledgerline.operators.lookups import fits_broadcast, lookup_join

    facts = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (None, "c")], "id long, note string")
    names = spark.createDataFrame([(1, "one"), (1, "one"), (None, "none")], "id long, name string")
    want = [(1, "a", "one"), (2, "b", None), (None, "c", None), (None, "c", None)]
    for limit in (0, 1000):
        got = lookup_join(facts, names, "id", {"name": "name"}, broadcast_limit=limit)
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert fits_broadcast(names, 3 * 16 + 10) and not fits_broadcast(names, 3 * 16 + 9)
