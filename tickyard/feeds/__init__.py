"""Producers that convert provider responses into topic messages."""
