"""Queries for the feature table and individual features."""
