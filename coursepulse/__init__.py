"""coursepulse: sales and user-activity marts for an online-course platform, on Spark.

The package turns raw course payments, page visits, activity logs and sale events
into typed, quality-checked tables and reporting marts: daily revenue per course
with month-to-date, year-to-date and all-time totals, popularity rankings and
hour-of-day traffic.  Batch jobs, nightly incremental refreshes and Structured
Streaming jobs share the same DataFrame transformations.

Layout:

- ``sources``   reading and writing tables, CSV marts, warehouse and JDBC loads
- ``functions`` column expressions (strict casts, calendar parts, JSON events)
- ``operators`` ``DataFrame -> DataFrame`` transformations (staging, sales,
  traffic, activity, quality, ranking, deduplication)
- ``plans``     end-to-end jobs and named queries over a folder of tables
- ``streaming`` Structured Streaming jobs over sale events and activity logs
"""

__all__ = ["functions", "operators", "plans", "schemas", "sources", "streaming"]
