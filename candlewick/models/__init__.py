"""The random forest for next-day price direction, and the models it is compared against."""
