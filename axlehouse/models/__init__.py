"""Statistical models for predictive maintenance and workshop planning."""
