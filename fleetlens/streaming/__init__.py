"""Structured Streaming operators whose results are independent of batch size and late arrival."""
