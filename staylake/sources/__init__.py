"""Readers for the landed raw tables, API responses and seeds."""
