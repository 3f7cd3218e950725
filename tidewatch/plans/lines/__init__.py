"""Queries on text lines."""
