"""cuvee: direct-to-consumer order analytics on Apache Spark.

The package turns order exports and raw order-API pages into typed order and
line tables, and offers DataFrame operators for campaign results, featured
product baskets, send-time analysis, shipping promotion ROI and shipping
subsidy accounting.  Every operator takes and returns Spark DataFrames and
stays lazy; nothing is collected to the driver except one-row results that a
caller asks for.

Layout:

* ``functions``  column expressions (parsing, local time, classification).
* ``sources``    readers and writers (tables, CSV exports, API pages, reports).
* ``operators``  table-level operators, one module per analysis family.
* ``plans``      whole queries and jobs of ``(spark, data_dir)``.
* ``streaming``  Structured Streaming jobs over the order-API fetch log.
"""

__version__ = "0.1.0"
