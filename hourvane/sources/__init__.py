"""Data sources and sinks: input tables, the weather API, datasets and keyed tables."""
