"""Queries on comments."""
