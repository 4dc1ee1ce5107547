"""Company financial statements."""
