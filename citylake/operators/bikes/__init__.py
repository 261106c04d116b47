"""Operators on bike-share station snapshots."""
