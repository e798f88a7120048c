"""Retail catalog and price-history analytics on Apache Spark.

The package turns landed product search responses and sitemap documents into
product, category and price tables, keeps those tables current from one
collection run to the next, detects price changes in batch or as a stream,
measures trailing price volatility and answers the search, history and ranking
questions a shop-tracking site asks.  Every job is a function from DataFrames
to DataFrames; reading and writing happen only at the edges (``sources``,
``plans``, ``streaming``).
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs", "session"]
