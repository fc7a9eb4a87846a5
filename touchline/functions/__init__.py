"""Column expressions and DataFrame transformations shared across jobs."""
