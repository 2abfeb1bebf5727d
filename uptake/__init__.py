"""uptake: package-adoption analytics on Spark.

Download events are landed incrementally, rolled up by day, week and month and
ranked for dashboards; code-host, news-site and search-interest signals are
shaped into tables; and generic loading operators (cursors, upserts, nested
normalisation, type conformance and validation) are provided as DataFrame
functions and Structured Streaming jobs.
"""

__version__ = "0.1.0"
