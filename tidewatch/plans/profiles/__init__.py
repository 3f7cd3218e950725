"""Queries on addresses and phones."""
