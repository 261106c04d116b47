"""Operators on air-quality documents and readings."""
