"""DataFrame operators: the transform, table constraints and their shared utilities."""
