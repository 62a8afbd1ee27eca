"""DataFrame operators: normalization, validation, current offers, search, profiling."""
