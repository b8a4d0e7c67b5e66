"""Ride queries: staging, the one big table, gold tables and analytics."""
