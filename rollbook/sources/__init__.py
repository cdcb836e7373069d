"""Readers and writers for CSV directories, stored tables, databases and the input archive."""
