"""Order and delivery analytics for a food delivery shop, built on Spark.

The package turns raw topics (orders, order statuses, courier positions,
product change events) into typed serving tables and answers the
operational questions asked of them: revenue trends, best sellers, time
spent in each status, stuck orders, courier positions, delivery distances
and the product catalogue scraped from the menu pages.

Layout:

* ``functions``  column expressions (time, geography, text, statistics)
* ``sources``    table readers, feed decoders and file sinks
* ``operators``  DataFrame-in, DataFrame-out building blocks
* ``plans``      whole jobs taking ``(spark, data_dir)``
* ``streaming``  Structured Streaming versions of the ingest and window jobs
"""

__all__ = ["session"]
