"""DataFrame -> DataFrame building blocks.  Nothing here writes or collects data."""
