"""Operators on hourly weather observations."""
