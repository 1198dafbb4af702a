"""Data-quality audits across the source tables."""
