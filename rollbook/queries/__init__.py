"""Predefined queries over a dataset (see ``rollbook.sources.dataset``).

Each takes a SparkSession and the dataset directory and returns a DataFrame. Queries that run a job use a
scratch store, so the dataset is never modified. Where a query can be expressed in SQL, its DuckDB
equivalent is defined next to it, and the tests compare the two.
"""

from datetime import datetime

# Default "current" timestamp for queries, fixed so that results are reproducible.
AS_OF = datetime(2024, 1, 30, 12)

# Train/test cutoff: models are trained on data before this timestamp and evaluated on the rest.
HOLDOUT_START = datetime(2024, 1, 24)
