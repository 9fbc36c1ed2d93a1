"""Readers for tables, delimited extracts and line streams."""
