"""Data sources and sinks: input tables, topics, the raw zone and stored tables."""
