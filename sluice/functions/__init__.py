"""Column functions: scalars, regex, XML in columns, and helpers for user code in Arrow batches."""
