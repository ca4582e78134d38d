"""Data products derived from silver reports."""
