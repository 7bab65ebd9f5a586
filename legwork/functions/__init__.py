"""Shared column expressions for dates, names and CSV parsing."""
