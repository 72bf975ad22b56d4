"""Jobs: operators composed into the payment pipeline's queries, each a function of (spark, tables_dir)."""
