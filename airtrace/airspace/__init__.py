"""Geospatial operators: airport and zone lookups, and aircraft proximity detection."""
