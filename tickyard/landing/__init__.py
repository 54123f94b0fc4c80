"""Topic ingestion into the raw zone, and raw zone maintenance."""
