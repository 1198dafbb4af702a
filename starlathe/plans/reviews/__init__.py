"""Product reviews: ingestion into columnar storage, normalisation and grouping of similar products."""
