"""Spark-native e-commerce event warehouse.

Lands clickstream, transaction and support-ticket messages into typed raw tables,
sets aside rejected and quarantined records, and builds a dimensional warehouse on
top: a unified event fact, daily metrics, funnels, purchase and browsing segments,
type-2 customer history, and data-quality checks.  Every transformation is a
function from DataFrames to a DataFrame made of built-in Spark operations.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
