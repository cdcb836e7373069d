"""Stages of the corpus preparation pipeline.

Each stage takes a Spark session, the previous stage's output, and the dataset directory containing ``labels``
and ``benchmark``. Every stage except the last preserves its input columns, including extra ones. Texts are
processed in full, and empty input produces empty output. See the underlying operators for edge cases.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rollbook.llm.decontamination import drop_contaminated
from rollbook.llm.importance import filter_by_importance
from rollbook.llm.jaccard_join import drop_near_duplicates
from rollbook.llm.packing import tokenize_and_split, pack_pieces
from rollbook.llm.queries import (
    END_OF_DOCUMENT,
    PACKING_VOCABULARY,
    SEQUENCE_TOKENS,
    read_quality_examples,
    read_corpus_table,
    read_documents,
)
from rollbook.llm.suffix_dedup import remove_repeated_spans
from rollbook.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop low-quality, toxic, null and blank texts using importance resampling, regardless of id."""
    return filter_by_importance(docs, read_quality_examples(spark, data_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each cluster.

    Identical rows are kept once. Rows with a null id or blank text are retained.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and update ``n_chars`` if present.

    No rows are dropped: a fully duplicated text becomes empty, and a null text stays null.
    """
    deduplicated_df = remove_repeated_spans(docs, min_bytes=200)
    return (
        deduplicated_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduplicated_df
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows that share ten consecutive words with a benchmark item, regardless of id. Null texts are retained."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize, split and pack documents, returning each piece with its token ids and sequence position.

    A null text produces only the end-of-document token.
    """
    return pack_pieces(
        tokenize_and_split(docs, PACKING_VOCABULARY, SEQUENCE_TOKENS, END_OF_DOCUMENT),
        SEQUENCE_TOKENS,
    )


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Run the named stages in order on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_documents(spark, data_dir)
    for name, stage in stages:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
