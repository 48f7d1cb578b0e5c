"""DataFrame operators: encoders, usage aggregation, profiling, ordering, metrics, scoring, explanation, monitoring."""
