"""Cleaning, loading, reporting and forecasting jobs for sales, staff and weather data on Spark."""

__version__ = "0.1.0"
