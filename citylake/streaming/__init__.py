"""Structured Streaming jobs that keep tables up to date as files arrive.

Late data is never dropped, and results do not depend on micro-batch boundaries or restarts.
"""
