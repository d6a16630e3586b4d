"""limnos: water-quality monitoring analytics on Spark.

The package inventories monitoring sites in an area of interest, relates them to
watersheds, lakes and streams, plans size-limited download batches, cleans and
de-duplicates measurement records, harmonizes their units and reports coverage.
Every step is a DataFrame -> DataFrame function, so Catalyst plans whole jobs.
"""

__version__ = "0.1.0"
