"""Retail sales and inventory pipeline, from raw files to a demand forecast."""
