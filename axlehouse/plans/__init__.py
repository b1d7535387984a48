"""Batch reports. Each is a DataFrame transformation with a ``(spark, data_dir)`` entry point."""
