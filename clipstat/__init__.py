"""clipstat: Spark-native analytics for weekly featured-video lists.

The library loads video records (Parquet tables, SQL dump text or JDBC),
checks them against their declared schema and keys, and computes the
analyses behind the project's charts: category breakdowns, views versus
engagement, duration histograms and density curves, daily publishing
trends, creator rankings and a short quadratic forecast of views.

Every operator is a lazy DataFrame transformation built from Spark's own
functions, so Catalyst prunes columns, pushes filters to the scan and plans
partial aggregation before each shuffle.
"""

__version__ = "0.2.0"
