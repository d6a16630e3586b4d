"""Continuous harmonization of results as they land."""
