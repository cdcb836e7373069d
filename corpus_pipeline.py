"""Pipeline that turns raw documents into packed training sequences.

Cheap document-level filters run first. Near-duplicate removal must precede passage deduplication;
otherwise a document and its duplicates would all be removed as repeated passages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm import stages

STAGES: list[tuple[str, stages.Stage]] = [
    ("quality_classifier", stages.filter_quality),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("repeated_passages", stages.cut_repeated_passages),
    ("decontamination", stages.drop_benchmark_leaks),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in the dataset directory ``sf_dir`` and return the packed segments."""
    return stages.run_stages(spark, STAGES, sf_dir)
