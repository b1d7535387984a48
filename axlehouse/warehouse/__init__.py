"""The warehouse's tables, published views and load jobs."""
