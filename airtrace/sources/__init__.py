"""Data sources and sinks: landed snapshots, catalog tables and exported datasets."""
