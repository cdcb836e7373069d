"""Generators for synthetic test documents."""

import random

from pyspark.sql.functions import lit

from rollbook.sources.literal import create_local_df

# Names that collide with the operators' own columns.
CONFLICTING_COLUMN_NAMES = "id tag row size count start end token block class bucket kept rank wanted host section space at".split()

_WORDS = [
    a + b + c
    for a in ("ka", "lo", "mé", "nu", "pi", "ře", "so", "tu")
    for b in "bdfgklmn"
    for c in ("", "a", "ek", "ost")
]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(_WORDS, k=num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def table(spark, rows, schema):
    """Create a multi-partition DataFrame from ``rows``, with extra columns to expose name collisions."""
    df = create_local_df(spark, rows, schema).repartition(3)
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def make_documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` rows."""
    return table(spark, rows, "doc_id bigint, text string")
