"""Queries on keyword rules and alarms."""
