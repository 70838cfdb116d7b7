"""Structured Streaming jobs over arriving sales: validation, dedup and running totals."""
