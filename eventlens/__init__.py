"""Profiles of coded news events by country, religion, role and time window, on Spark."""

__version__ = "0.1.0"
