"""Structured Streaming loads of newly landed raw files into silver tables."""
