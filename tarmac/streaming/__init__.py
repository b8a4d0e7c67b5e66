"""Structured Streaming flows and the stored tables they maintain."""
