"""Sinks for atomic table writes, GeoJSON documents and vector tiles."""
