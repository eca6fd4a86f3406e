"""Structured Streaming jobs over record deliveries and run logs."""
