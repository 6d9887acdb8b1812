"""tallyspark: inventory, production and system-usage analytics on Spark.

The package is organised as

* ``sources``   -- typed readers for the ERP and shop-floor tables and the text exports;
* ``functions`` -- reusable column expressions (labels, bands, rule classifiers, rounding);
* ``operators`` -- relational building blocks (current document version, latest row per key,
  keyed upserts, distributed running sums, size-checked broadcasts);
* ``plans``     -- the reports themselves, as functions from DataFrames to DataFrames;
* ``streaming`` -- Structured Streaming loads that keep running totals current;
* ``jobs``      -- ready-to-run entry points taking ``(spark, folder)``.

Operators never trigger Spark actions; only sources, sinks and the jobs touch storage.
"""

__version__ = "0.1.0"
