"""Retention analytics and churn prediction for app events, on Apache Spark."""

__version__ = "0.1.0"
