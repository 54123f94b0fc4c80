"""Reports on feed health and the data quality of stored quotes."""
