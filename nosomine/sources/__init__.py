"""Readers for input tables, fetched XML responses and externally supplied files."""
