"""Readers and writers: source tables, tab-delimited extracts, GeoJSON, CSV exports and stored tables."""
