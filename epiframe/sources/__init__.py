"""Readers for the report tables, CSV day files, GeoJSON documents and HTML pages."""
