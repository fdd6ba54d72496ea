"""clientele: customer analytics on Spark.

Turns a table of retail purchase lines into per-customer insight:
recency, frequency, monetary and category features, named segments,
next-quarter spend forecasts and the reports built on them. Every job is
a composition of DataFrame, SQL and MLlib operations, so it runs the same
on a laptop and on a cluster.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "catalog"]
