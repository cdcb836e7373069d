"""Restart-safe jobs that read input, apply the operators and write to a store."""
