"""Runnable jobs ``job(spark, tables_dir) -> DataFrame`` over the input tables."""
