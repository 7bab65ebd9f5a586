"""Readers and writers for input tables, text files, delimited reports and versioned tables."""
