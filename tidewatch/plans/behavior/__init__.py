"""Queries on behaviour events."""
