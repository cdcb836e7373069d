"""Find benchmark passages in a corpus with a prefix-filtered containment join.

Each window of a benchmark item is a set of (shingle, offset) pairs. A document span that meets the containment
threshold must contain at least one shingle from the window's prefix, i.e. its rarest shingles (only the single
rarest for full containment). Only prefix shingles are used as join keys. Length and positional filters prune
candidates where the window would not fit in the document, and the rest are verified word by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.llm.arrays import slice_text_batches
from rollbook.llm.frames import (
    ROW_KEY,
    count_hash_buckets,
    drop_rows_by_key,
    join_annotations,
    map_texts,
    row_key,
    encode_utf8,
)
from rollbook.llm.words import (
    ALPHANUMERIC,
    ngrams,
    hashes_to_buckets,
    get_word_bytes,
    split_words,
)
from rollbook.operators.keys import skew_aware_join
from rollbook.scratch import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

# Both broadcast tables have a fixed size, independent of the corpus and the benchmark.
_FREQUENCY_BUCKETS = 1 << 20
_PREFILTER_BITS = 1 << 25

_PREFIX_SCHEMA = "item string, token bigint, offset int, shingle_words int, needed int, words array<binary>"
_PROBES_TYPE = "array<struct<token: bigint, position: bigint, first: bigint, context: array<binary>>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    containment: float = 1.0,
    shingle_words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the benchmark overlap of each row of ``docs``: its id, ``n_words``, ``n_hit`` and ``items``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of a ``benchmark`` item (``item_id``, ``text``), or the whole item if it
    is shorter. A window matches a document span of the same length if at least a ``containment`` fraction of
    its shingles appear at the same offsets; 1.0 requires an exact match. ``n_hit`` counts the words covered
    by any match, and ``items`` lists the ids of the matched items, sorted as strings.

    Texts are never truncated. Null or empty text in either input has no words. Each row of ``docs`` is
    evaluated on its own text, even if its id is null or duplicated. Duplicate items count once, and an item
    with a null id contributes to ``n_hit`` but not to ``items``. Other columns are ignored. An empty
    benchmark produces no matches, and an empty corpus produces an empty result.
    """
    probes_df, matches_df = _find_benchmark_matches(
        docs, benchmark, id_col, text_col, window_words, containment, shingle_words
    )
    matched_positions = flatten(
        collect_set(sequence("start", col("start") + col("length") - 1))
    )
    hits_df = matches_df.groupBy(*ROW_KEY).agg(
        size(array_distinct(matched_positions)).alias("n_hit"),
        sort_array(collect_set("item")).alias("items"),
    )
    return join_annotations(probes_df.drop("probes"), hits_df, ROW_KEY).select(
        col("doc_id").alias(id_col),
        "n_words",
        zeroifnull("n_hit").cast("long").alias("n_hit"),
        coalesce("items", array()).alias("items"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    **options,
) -> DataFrame:
    """Drop the rows of ``docs`` in which :func:`find_contamination` finds a match.

    Each row is evaluated on its own text, even if its id is null or duplicated.
    """
    _, matches_df = _find_benchmark_matches(
        docs, benchmark, id_col, text_col, **options
    )
    return drop_rows_by_key(
        docs, matches_df.select(*ROW_KEY).distinct(), id_col, text_col
    )


def _find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str,
    text_col: str,
    window_words: int = WINDOW_WORDS,
    containment: float = 1.0,
    shingle_words: int = SHINGLE_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Return per-document probes from :func:`_extract_probes` and window matches from :func:`_verify_matches`."""
    if not 0 < containment <= 1 or min(window_words, shingle_words) < 1:
        raise ValueError(
            "containment must lie in (0, 1], and window_words and shingle_words must be positive"
        )
    broadcast = docs.sparkSession.sparkContext.broadcast
    shingle_words = min(shingle_words, window_words)
    texts_df = docs.select(
        col(id_col).cast("long").alias("doc_id"),
        *row_key(id_col, text_col),
        encode_utf8(text_col),
    )
    items_df = benchmark.select(
        col("item_id").cast("string").alias("item"), encode_utf8("text")
    )
    widths = _shingle_widths(items_df, shingle_words)

    def get_shingle_buckets(batch: pa.RecordBatch) -> np.ndarray:
        words = split_words(batch["text"], ALPHANUMERIC)
        return np.concatenate(
            [
                hashes_to_buckets(ngrams(words, width).hashes, _FREQUENCY_BUCKETS)
                for width in widths
            ]
        )

    frequencies = broadcast(
        count_hash_buckets(
            texts_df.select("text"), get_shingle_buckets, _FREQUENCY_BUCKETS
        )
    )
    prefixes_df = materialize(
        _build_prefix_index(
            items_df, frequencies, window_words, shingle_words, containment
        ),
        "prefixes",
    )
    probes_df = materialize(
        _extract_probes(
            texts_df, broadcast(_build_prefilter(prefixes_df)), widths, window_words
        ),
        "probes",
    )
    return probes_df, _verify_matches(probes_df, prefixes_df)


def _shingle_widths(items_df: DataFrame, shingle_words: int) -> list[int]:
    """Return ``shingle_words`` and the distinct lengths of shorter items, which each form a single shingle."""

    def get_capped_lengths(batch: pa.RecordBatch) -> np.ndarray:
        return np.minimum(
            np.diff(split_words(batch["text"], ALPHANUMERIC).offsets), shingle_words
        )

    length_counts = count_hash_buckets(items_df, get_capped_lengths, shingle_words + 1)
    return [width for width in range(1, shingle_words) if length_counts[width]] + [
        shingle_words
    ]


def _build_prefix_index(
    items_df: DataFrame,
    frequencies: Broadcast,
    window_words: int,
    shingle_words: int,
    containment: float,
) -> DataFrame:
    """Index each window of each item by the shingles that are least frequent in the corpus.

    The prefix length is the number of shingles a match is allowed to miss, plus one.
    """
    schema = to_arrow_schema(StructType.fromDDL(_PREFIX_SCHEMA))

    def generate_prefix_rows(item: pa.RecordBatch) -> Iterator[tuple]:
        item_id = item["item"][0].as_py()
        words = split_words(item["text"], ALPHANUMERIC)
        length = min(len(words.hashes), window_words)
        width = min(len(words.hashes), shingle_words)
        if not length:
            return
        hashes = ngrams(words, width).hashes
        num_shingles = length - width + 1
        min_overlap = max(1, math.ceil(round(containment * num_shingles, 9)))
        corpus_counts = frequencies.value[hashes_to_buckets(hashes, _FREQUENCY_BUCKETS)]
        tokens = hashes.view(np.int64).tolist()
        for start in range(len(words.hashes) - length + 1):
            window = get_word_bytes(words, start, start + length)
            for offset in np.argsort(
                corpus_counts[start : start + num_shingles], kind="stable"
            )[: num_shingles - min_overlap + 1].tolist():
                yield item_id, tokens[
                    start + offset
                ], offset, width, min_overlap, window

    def generate_prefix_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            rows = [
                row
                for index in range(len(batch))
                for row in generate_prefix_rows(batch.slice(index, 1))
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

    return items_df.mapInArrow(generate_prefix_batches, _PREFIX_SCHEMA).distinct()


def _build_prefilter(prefixes_df: DataFrame) -> np.ndarray:
    """Build a bitmap of the prefix tokens, used to filter out most corpus shingles before the join."""
    bit_index = pmod("token", lit(_PREFILTER_BITS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    sparse_bitmap = (
        prefixes_df.groupBy(shiftright(bit_index, 6).alias("index"))
        .agg(bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(_PREFILTER_BITS // 64, np.int64)
    bitmap[sparse_bitmap["index"].to_numpy()] = sparse_bitmap["bits"].to_numpy()
    return bitmap


def _extract_probes(
    texts_df: DataFrame, prefilter: Broadcast, widths: Sequence[int], window_words: int
) -> DataFrame:
    """Return each document's ``n_words`` and the shingles that pass the prefilter.

    Each shingle comes with enough surrounding words to verify any window that could contain it.
    """
    schema = StructType.fromDDL(
        f"doc_id bigint, id bigint, tag int, n_words bigint, probes {_PROBES_TYPE}"
    )
    probes_type = to_arrow_schema(schema).field("probes").type

    def generate_probe_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = split_words(batch["text"], ALPHANUMERIC)
            lengths = np.diff(words.offsets)
            probes = [[] for _ in range(len(batch))]
            for width in widths:
                hashes, offsets = ngrams(words, width)
                tokens = hashes.view(np.int64)
                candidates = np.flatnonzero(
                    prefilter.value[(tokens & (_PREFILTER_BITS - 1)) >> 6]
                    >> (tokens & 63)
                    & 1
                )
                for index, row in zip(
                    candidates, np.searchsorted(offsets, candidates, "right") - 1
                ):
                    position = index - offsets[row]
                    start = max(position + width - window_words, 0)
                    end = min(position + window_words, lengths[row])
                    context = get_word_bytes(
                        words, words.offsets[row] + start, words.offsets[row] + end
                    )
                    probes[row].append((tokens[index], position, start, context))
            keys = {name: batch[name] for name in ("doc_id", *ROW_KEY)}
            yield pa.record_batch(
                keys | {"n_words": lengths, "probes": pa.array(probes, probes_type)}
            )

    return map_texts(texts_df, generate_probe_batches, schema)


def _verify_matches(probes_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    """Return the verified matches: the document's row key, the ``item``, and ``start`` and ``length`` in words."""
    candidates_df = skew_aware_join(
        probes_df.select(*ROW_KEY, "n_words", inline("probes")),
        prefixes_df,
        ["token"],
        "inner",
    )
    start = col("position") - col("offset")
    length = size("words")
    width = col("shingle_words")
    long_enough = col("n_words") >= length
    in_bounds = (start >= 0) & (start + length <= col("n_words"))
    context_offset = (start - col("first")).cast("int")
    offsets = sequence(lit(1), length - width + 1)
    matched_offsets = F.filter(
        offsets,
        lambda i: F.slice("words", i, width)
        == F.slice("context", context_offset + i, width),
    )
    is_match = when(long_enough & in_bounds, size(matched_offsets) >= col("needed"))
    return candidates_df.where(is_match).select(
        *ROW_KEY, "item", start.alias("start"), length.alias("length")
    )
