"""Clickstream analytics on Spark: session features, segments, propensity, nudges and A/B tests."""

__version__ = "0.1.0"
