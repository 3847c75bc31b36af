"""Cohorts, point-in-time features and time-to-event outcomes from event tables, on Spark."""

__version__ = "0.1.0"
