"""Checkpointed jobs that process data incrementally, on a schedule or on demand."""
