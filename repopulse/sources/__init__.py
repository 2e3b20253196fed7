"""Readers: project tables, hourly archives and their listings."""
