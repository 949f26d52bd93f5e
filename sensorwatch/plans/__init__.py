"""End-to-end jobs. Each public job takes ``(spark, folder)`` where ``folder``
holds the plant tables, runs on Spark, writes its sink if it has one, and returns
its result as a DataFrame."""
