"""Queries over the daily bar feed."""
