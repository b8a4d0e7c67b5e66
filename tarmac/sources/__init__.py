"""Readers: table scans and streams, the message topic and the landing folder."""
