"""Entity resolution for ambiguous usernames, using a learned pairwise matcher and clustering."""
