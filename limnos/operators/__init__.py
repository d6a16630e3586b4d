"""DataFrame -> DataFrame operators of the water-quality jobs."""
