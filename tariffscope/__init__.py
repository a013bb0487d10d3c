"""Subscriber analytics on Spark: usage billing, revenue statistics, churn and
premium-plan propensity models, built from DataFrame, Spark SQL and MLlib
operations so the same code runs on a laptop or a cluster."""

__version__ = "0.1.0"
