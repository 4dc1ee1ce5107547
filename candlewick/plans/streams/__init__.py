"""Live tables, rebuilt from the archived feeds."""
