"""Column expressions for casting, JSON, timestamps, geospatial data, alert rules and masking."""
