"""Ingest place files into the locations table used to fetch weather data."""
