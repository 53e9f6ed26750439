"""Readers and writers for delivered files, CSV and JSON content, and tables."""
