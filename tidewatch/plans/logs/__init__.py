"""Queries on application logs."""
