"""Readers and writers for tables, text lines, CSV formats and stored results."""
