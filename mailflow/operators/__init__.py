"""DataFrame-in, DataFrame-out operators: ingestion, traffic counts, reply matching."""
