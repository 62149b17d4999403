"""Structured Streaming jobs that count each row exactly once despite late or duplicate arrivals."""
