"""Structured Streaming jobs over the order-API fetch log."""
