"""Cleaning and validation of the manually maintained customer and employee files."""
