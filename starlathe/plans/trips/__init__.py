"""Bike-share trips: validated full loads, monthly incremental loads and derived tables."""
