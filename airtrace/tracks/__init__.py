"""Trajectory analysis of time-ordered aircraft reports: legs, movements, alerts and geometry."""
