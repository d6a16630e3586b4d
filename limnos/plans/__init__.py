"""Composite jobs: the data pull from inventory to harmonized export, and its runs."""
