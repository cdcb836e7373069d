"""Queries that run each corpus operator with production parameters on a full table in a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from rollbook.llm.decontamination import find_contamination
from rollbook.llm.frames import encode_utf8
from rollbook.llm.importance import importance_resample
from rollbook.llm.jaccard_join import JaccardJoin
from rollbook.llm.nn_descent import nn_descent
from rollbook.llm.packing import tokenize_and_split, pack_pieces
from rollbook.llm.site_templates import extract_main_text
from rollbook.llm.suffix_dedup import remove_byte_spans, find_repeated_spans
from rollbook.llm.token_counts import count_tokens
from rollbook.sources.dataset import split_for_parallelism

COUNTING_VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
PACKING_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with enough partitions to use all cores."""
    return split_for_parallelism(read_corpus_table(spark, data_dir, "documents"))


def read_quality_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``labels`` and flag high-quality, non-toxic documents as ``wanted``."""
    is_positive = (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", is_positive.alias("wanted")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links (same label, cosine threshold 0.93), connected component and keep flag."""
    return nn_descent(
        read_corpus_table(spark, data_dir, "embeddings"),
        threshold=0.93,
        label_col="label",
    ).classes()


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents selected by importance resampling towards the high-quality, non-toxic labelled examples."""
    return importance_resample(
        read_documents(spark, data_dir), read_quality_examples(spark, data_dir)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents that exceed ``TOKEN_LIMIT``."""
    counts_df = count_tokens(read_documents(spark, data_dir), COUNTING_VOCABULARY)
    return counts_df.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's token id checksum and position in a sequence of ``SEQUENCE_TOKENS`` tokens."""
    documents = read_documents(spark, data_dir)
    pieces = tokenize_and_split(
        documents, PACKING_VOCABULARY, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_template_subtrees",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams and summarize the matching items."""
    contamination_df = find_contamination(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT is_item, id, width, unnest(range(len(words) - width + 1)) AS start,
           unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS passage
    FROM split, (SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0)
    WHERE NOT is_item OR width = least(len(words), 10)
), hit_words AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.start, doc.start + doc.width)) AS word
    FROM windows doc JOIN windows item USING (passage) WHERE item.is_item AND NOT doc.is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.id IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.85."""
    return JaccardJoin(
        read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    ).classes()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and spans covered by repeated 200-byte substrings, and hash the remaining bytes."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    annotated_df = find_repeated_spans(documents, min_bytes=200)
    n_removed = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return annotated_df.select(
        "doc_id",
        length(encode_utf8("text")).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2(remove_byte_spans(encode_utf8("text"), col("spans")), 256).alias(
            "kept_sha256"
        ),
    )
