"""Analyses over the loaded events: how activity changed, and where."""
