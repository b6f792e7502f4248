"""DataFrame operators. Each takes and returns DataFrames and works in batch and streaming."""
