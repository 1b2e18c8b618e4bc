"""Structured Streaming loads of landed raw rows."""
