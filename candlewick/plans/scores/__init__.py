"""Queries over external model scores."""
