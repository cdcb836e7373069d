"""Pack tokenized documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Spark splits documents into pieces, builds a length histogram and numbers the pieces of each length. The packing
plan is computed from the histogram alone and maps ranges of row numbers for each length to sequences.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    least,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from rollbook.llm.arrays import slice_text_batches
from rollbook.llm.bulk_encoder import BulkEncoder
from rollbook.llm.frames import map_texts
from rollbook.llm.packing_plan import PackingStrategy, plan_sequences
from rollbook.llm.vocabulary import Vocabulary, broadcast_vocabulary
from rollbook.operators.ordering import number_rows
from rollbook.sources.literal import create_local_df

_ENCODE_BATCH_BYTES = 8 << 20
# Maximum number of distinct lengths in the plan. For larger capacities, lengths are rounded up into buckets.
_MAX_PLANNED_LENGTHS = 1024


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: str,
    capacity: int,
    eos_token_id: int,
    tokenizer_dir: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split it into pieces of at most ``capacity`` tokens.

    Returns one row per piece with the document id, ``piece``, ``start``, ``length`` and ``ids``. Token ids match
    the output of ``tokenizers`` for the ``vocabulary`` file in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``) and
    are stored as little-endian unsigned 32-bit integers. Only documents longer than ``capacity`` are split: the
    first piece holds the remainder and the rest are full.

    Texts are never truncated. A null or empty text yields the single token ``eos_token_id``. Each row produces
    its own pieces, even if its id is null or duplicated. Other columns are ignored, and empty input produces
    no pieces.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    vocabulary_broadcast = broadcast_vocabulary(
        docs.sparkSession, vocabulary, tokenizer_dir, BulkEncoder.check
    )

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_text_batches(batches, size=_ENCODE_BATCH_BYTES):
            encoder = encoder or BulkEncoder(Vocabulary(vocabulary_broadcast.value))
            (encoded, offsets), pieces = encoder.encode(batch["text"]), []
            for row, (doc_start, doc_end) in enumerate(pairwise(offsets.tolist())):
                token_ids = np.append(encoded[doc_start:doc_end], eos_token_id).astype(
                    "<u4"
                )
                boundaries = 0, *range(
                    (len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity
                )
                for piece_index, (start, end) in enumerate(pairwise(boundaries)):
                    pieces.append(
                        (
                            row,
                            piece_index,
                            start,
                            end - start,
                            token_ids[start:end].tobytes(),
                        )
                    )
            rows, piece_indices, starts, lengths, token_ids = zip(*pieces)
            columns = {
                "piece": pa.array(piece_indices, pa.int32()),
                "start": starts,
                "length": lengths,
                "ids": token_ids,
            }
            yield pa.record_batch({"id": batch["id"].take(list(rows))} | columns)

    texts = docs.select(col(id_col), coalesce(text_col, lit(""))).toDF("id", "text")
    piece_fields = StructType.fromDDL(
        "piece int, start bigint, length bigint, ids binary"
    )
    return map_texts(
        texts, encode_and_split, StructType([texts.schema["id"], *piece_fields])
    ).withColumnRenamed("id", id_col)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` within that sequence.

    Both start at 0, and pieces are contiguous within a sequence. Pieces of equal length, including duplicate
    rows, are interchangeable and each get their own slot. They are numbered in their existing partitions, so
    common lengths do not cause skew. Other columns pass through, except that an existing ``sequence_id`` or
    ``offset`` is replaced. Empty input produces an empty result. Raises ``ValueError`` if a length is null or
    not between 1 and ``capacity``.
    """
    bucket_width = math.ceil(capacity / _MAX_PLANNED_LENGTHS)
    length_bucket = least(
        ceil(col("length") / bucket_width), lit(capacity // bucket_width)
    )
    size = when(col("length").between(1, capacity), length_bucket)
    rows = pieces.select(
        struct("*").alias("row"), zeroifnull(size).alias("size")
    ).sortWithinPartitions("size")
    numbered = number_rows(
        rows.withColumn("task", spark_partition_id()),
        "number",
        ["task"],
        within=["size"],
    )

    histogram = np.zeros(capacity // bucket_width + 1, np.int64)
    for planned_length, count in numbered.groupBy("size").count().collect():
        histogram[planned_length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have a length that is not from 1 to {capacity}"
        )
    schema = "size bigint, first bigint, last bigint, per_sequence bigint, first_sequence bigint"
    placements = create_local_df(
        pieces.sparkSession, _iter_placements(plan_sequences(histogram)), schema
    )

    # A plan has at most a few strategies per planned length, so it is small enough to broadcast.
    packed = numbered.join(broadcast(placements), "size").where(
        col("number").between(col("first"), col("last"))
    )
    packed = packed.withColumn(
        "sequence_id", expr("first_sequence + (number - first) div per_sequence")
    )
    cumulative_length = F.sum("row.length").over(
        Window.partitionBy("sequence_id").orderBy(desc("size"), "number")
    )
    packed = packed.withColumn("offset", cumulative_length - col("row.length"))
    passthrough_cols = (
        col("row")[name].alias(name)
        for name in pieces.columns
        if name not in ("sequence_id", "offset")
    )
    return packed.select(*passthrough_cols, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``sequence_id``, concatenated ``ids`` and piece start ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id", token_ids.alias("ids"), col("pieces.offset").alias("offsets")
    )


def _iter_placements(strategies: list[PackingStrategy]) -> Iterator[tuple[int, ...]]:
    """Yield the row number range and target sequences for each piece length in each packing strategy."""
    assigned_counts, first_sequence = Counter(), 0
    for length_counts, num_sequences in strategies:
        for length, count in length_counts:
            yield length, assigned_counts[length] + 1, assigned_counts[
                length
            ] + count * num_sequences, count, first_sequence
            assigned_counts[length] += count * num_sequences
        first_sequence += num_sequences
