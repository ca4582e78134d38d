"""Structured Streaming jobs that process data incrementally and resume from checkpoints."""
