"""Column-level building blocks: JSON text checks, row encoders, keys, casts, splits."""
