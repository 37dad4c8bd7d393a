"""DataFrame operators: relational helpers, aggregates, skew-safe windows, size-checked joins, type inference."""
