"""DataFrame transformations: ingestion steps, the five views and skew-resistant operators."""
