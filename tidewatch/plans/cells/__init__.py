"""Queries on wide-column cells."""
