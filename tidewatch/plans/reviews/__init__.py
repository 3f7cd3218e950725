"""Queries on raw and segmented reviews."""
