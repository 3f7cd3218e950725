"""Queries on stored web pages."""
