"""Market-wide metrics."""
