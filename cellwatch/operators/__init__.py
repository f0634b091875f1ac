"""DataFrame operators: scoring, aggregation, indexing, sampling, models."""
