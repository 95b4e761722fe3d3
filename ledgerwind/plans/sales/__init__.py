"""Cleaning, validation, loading and reporting for store sales lines."""
