"""DataFrame transformations that work on both batch tables and streaming micro-batches."""
