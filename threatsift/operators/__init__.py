"""Reusable DataFrame operators for matching, merging, OCR, graph algorithms and aggregation."""
