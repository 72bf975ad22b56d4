"""ledgerline: change-data-capture analytics for payments on Spark.

The library turns a log of inserts, updates and deletes into current tables,
enriches valid payments with customer and merchant attributes, computes
event-time merchant revenue (complete and on-time), keeps the latest version of
each stored row, and routes undecodable messages to a dead-letter table.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code serves batch reads and Structured Streaming
micro-batches, and Catalyst is free to prune columns and push filters into the
Parquet scans.
"""

__all__ = ["schemas", "session"]
