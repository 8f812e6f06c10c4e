"""encore: sales and customer analytics for a music store, built on Spark.

The library reads a store's raw tables (customers, invoice headers and lines
as delivered by an order feed, and the track catalog), derives the current
version of every feed row, and answers the store's questions as Spark
DataFrame plans: data-quality audits, product and market rankings, customer
profiles, churn and cohorts, risk and value segments, basket affinity,
recommendations, approximate dashboards, learned models and streaming
maintenance of current tables.

Layout:

* ``encore.sources``   table schemas, loading, current-version views, file-system helpers
* ``encore.functions`` column expressions shared by the reports (money, names, dates)
* ``encore.operators`` the analytical operators, ``StoreTables -> DataFrame``
* ``encore.plans``     batch jobs that write tables (curation, upserts, archives, report refresh)
  and the standard report set, each a function of ``(spark, folder)``
* ``encore.streaming`` Structured Streaming jobs over the feeds
"""

__version__ = "0.1.0"
