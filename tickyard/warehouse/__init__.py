"""Typed quote and alert tables, with their load jobs and views."""
