"""Request processing for a hospital document collection with nested and flat schemas."""
