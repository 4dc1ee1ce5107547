"""Queries over price files and workbooks."""
