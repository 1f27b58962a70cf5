"""Equity analytics on Spark.

Turns daily stock-screener exports and news feeds into typed tables, rolling
technical indicators, peer-relative factors, lexicon news sentiment and a
configurable overall rating, all as DataFrame operations.
"""

__version__ = "0.1.0"
