"""Run one job from the command line.

    python -m ledgerline.run plans.payments.merchant_revenue_1min /data/payments --out /data/out/revenue
    spark-submit --py-files ledgerline.zip -m ledgerline.run plans.lateness.on_time_revenue s3a://bucket/tables

The job is named by its module under ``ledgerline`` and its function, which
takes ``(spark, tables_dir)``. The result is written as Parquet to ``--out``
(overwriting it), or its first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib

from ledgerline.session import build_session


def resolve(name: str):
    module, _, func = name.rpartition(".")
    if not module:
        raise SystemExit(f"name a job as <module>.<function>, for example plans.payments.current_state; got {name!r}")
    return getattr(importlib.import_module(f"ledgerline.{module}"), func)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one ledgerline job.")
    parser.add_argument("job", help="<module>.<function> under ledgerline, e.g. plans.payments.enriched_transactions")
    parser.add_argument("tables_dir", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    df = resolve(args.job)(spark, args.tables_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
