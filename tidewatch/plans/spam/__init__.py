"""Queries on the spam filter."""
