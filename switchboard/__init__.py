"""Call-record and contact-network analytics on Spark.

The package turns raw call and SMS legs into caller-to-callee edges, counts
traffic that stays within one radio cell, profiles each subscriber's direct,
two-hop, mutual and overlapping contacts, and offers the table maintenance,
text search and message-log jobs that surround that core.

Layout:

* ``sources``   -- declared schemas and readers for the input tables.
* ``functions`` -- column expressions that clean raw text (durations, dates,
  service types, phone-number keys, tokens, folded names).
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``plans``     -- runnable jobs of the form ``job(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming forms of the incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
