"""Restartable jobs that process each feed through the Bronze, Silver and Gold layers."""
