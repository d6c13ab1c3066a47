"""Readers and writers for tables, CSV extracts, score logs and run folders."""
