"""DataFrame -> DataFrame building blocks of the marketplace jobs."""
