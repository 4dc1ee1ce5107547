"""Dashboard queries."""
