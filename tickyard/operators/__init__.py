"""Skew-resistant operators for data in which one symbol, file or duplicate group holds most of the rows."""
