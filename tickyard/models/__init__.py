"""Models trained on historical quotes."""
