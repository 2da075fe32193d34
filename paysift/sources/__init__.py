"""Readers and writers for payment tables, CSV exports and JSON feeds."""
