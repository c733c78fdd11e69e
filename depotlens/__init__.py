"""Delivery-order analytics on Spark.

Cleans raw order and target sheets of a fuel-delivery business into typed
tables, and computes sales against targets, revenue and product breakdowns,
customer retention, rider and delivery performance and a rule-based
executive briefing, as DataFrame operators built from Spark's own functions.
"""

__version__ = "0.1.0"
