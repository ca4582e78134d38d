"""Data quality: named rules, table-level checks, and monitoring of the feed and pipeline runs."""
