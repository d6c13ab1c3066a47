"""Exploratory analysis of a labelled table. ``label`` names a column that is 1 for fraud, else 0.

Each operator shares its scans across all requested columns and shuffles aggregated counts rather
than raw rows. Missing values must be null, and doubles must be finite.
"""
