"""Data quality: pre-load checks, post-load constraints, column profiling and duplicate customer detection."""
