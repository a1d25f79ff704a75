"""Catalog analytics on Spark.

Typed ingestion of a product catalog with bills of materials, hierarchy
resolution, certified metrics, exploratory aggregates, data-quality checks,
a retirement-risk workflow and session-recording edits, all written as
DataFrame-in, DataFrame-out operators that Catalyst plans and Spark runs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
