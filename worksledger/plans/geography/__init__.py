"""Geospatial jobs for boundary maps and contract locations."""
