"""Transformations between layers: snapshots to raw, raw to bronze and bronze to silver."""
