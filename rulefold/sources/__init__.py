"""Readers for stored tables, CSV files and workbooks."""
