"""Data sources and sinks: stages, file formats, loads and stored tables."""
