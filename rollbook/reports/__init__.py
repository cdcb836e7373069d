"""Read-only reports on the source feed, user accounts and audit tables. Each takes and returns DataFrames."""
