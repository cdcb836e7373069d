"""Deduplicate exact substrings by sorting suffixes with bucket-pointer refinement.

A *window* is the first ``min_bytes`` bytes of a suffix. It is a duplicate if another suffix sorts into the
same bucket at that depth. A single task cannot sort all suffixes, so they are partitioned first:

1. Windows are bucketed by their *anchor* (minimizer), the q-gram in the window with the smallest hash. Equal
   windows have equal anchors, and adjacent windows usually share one, so they are shuffled as a single row.
   A bucket with only one anchor occurrence has no duplicates, and its text is never shuffled.
2. The remaining buckets receive their text as deduplicated *snippets*. A bucket too large for one task is
   split by longer q-grams until it fits.
3. Each task sorts the suffixes in its buckets by bucket-pointer refinement (Schürmann and Stoye, "An incomplex
   algorithm for fast suffix array construction", 2007) and removes unique windows from the candidates.

Hashes are only used for partitioning. Duplicates are confirmed by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rollbook.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    concat_text_bytes,
    concat_ranges,
    run_bounds,
    slice_text_batches,
)
from rollbook.llm.frames import (
    ROW_KEY,
    join_annotations,
    let,
    map_texts,
    row_key,
    encode_utf8,
)
from rollbook.operators.keys import skew_aware_join
from rollbook.scratch import (
    materialize,
    materialize_and_release,
    materialize_with_count,
)

_ANCHOR_BYTES = 32
_WINDOW_BATCH_SIZE = 1 << 16
# Each round splits an oversized bucket by dividing its range of anchor offsets into this many parts.
_MAX_SPLIT_ROUNDS = 4

_RUN_SCHEMA = "id bigint, tag int, start bigint, end bigint"
_SNIPPET_SCHEMA = (
    "id bigint, tag int, start bigint, bucket bigint, lead bigint, text binary"
)


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, each from ``start`` to ``end`` in text ``row``.

    ``lead`` is the anchor's byte offset from ``start``. ``new`` is false if the previous run has the same anchor.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bucket: np.ndarray
    lead: np.ndarray
    new: np.ndarray


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_snippets: int = 4096,
) -> DataFrame:
    """Add ``spans``, the maximal UTF-8 byte ranges covered by repeated substrings of ``min_bytes`` bytes.

    Each span has a ``start`` and an exclusive ``end``. All occurrences are marked, including the first and
    any that overlap within a text. Matches never cross document boundaries. Buckets with more than
    ``bucket_snippets`` distinct snippets are split, which bounds memory without affecting the result.

    Texts are processed in full. A text that is null, empty or shorter than ``min_bytes`` has no spans. Each row
    is a separate document regardless of id, so duplicate rows match each other. Other columns pass through,
    except that an existing ``spans`` column is replaced. Empty input returns an empty result.
    """
    if min_bytes < 1 or bucket_snippets < 1:
        raise ValueError("min_bytes and bucket_snippets must be positive")
    key_cols = row_key(id_col, text_col)
    texts = docs.select(*key_cols, encode_utf8(text_col))
    spans = materialize_and_release(
        docs.sparkSession,
        lambda: _compute_repeated_spans(texts, min_bytes, bucket_snippets),
        "spans",
    )
    annotated_df = join_annotations(
        docs.select(*key_cols, struct("*").alias("row")), spans, ROW_KEY
    )
    return annotated_df.select(
        col("row").withField("spans", coalesce("spans", array())).alias("row")
    ).select("row.*")


def remove_repeated_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from each text, leaving everything else unchanged.

    Characters only partially covered by a span are also removed, so the text remains valid UTF-8.
    """
    input_df = docs.select(
        struct("*").alias("source"),
        col(id_col).alias("doc_id"),
        col(text_col).alias("text"),
    )
    remaining_text = remove_byte_spans(
        encode_utf8("text"), col("spans"), whole_characters=True
    ).cast("string")
    text = when(size("spans") > 0, remaining_text).otherwise(col("text"))
    annotated_df = find_repeated_spans(input_df, **options)
    return annotated_df.select(
        col("source").withField(text_col, text).alias("row")
    ).select("row.*")


def remove_byte_spans(
    data: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Return ``data`` without the byte ranges in ``spans``, which must be sorted."""

    def remove_spans(data: Column) -> Column:
        def align_boundary(position: Column, step: int) -> Column:
            if not whole_characters:
                return position
            candidate_offsets = [position + step * distance for distance in range(4)]
            boundaries = (
                when(~substring(data, offset + 1, 1).between(b"\x80", b"\xbf"), offset)
                for offset in candidate_offsets
            )
            return coalesce(*boundaries, position)

        starts = array_prepend(
            transform(spans, lambda span: align_boundary(span["end"], 1)), 0
        )
        ends = array_append(
            transform(spans, lambda span: align_boundary(span["start"], -1)),
            length(data),
        )
        segments = zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )
        return array_join(segments, "").cast("binary")

    return let(data, remove_spans)


def bucket_pointers(data: bytes, depth: int) -> np.ndarray:
    """Return the start index of each suffix's bucket in the suffix array of ``data``, sorted to ``depth`` bytes.

    Suffixes are first bucketed by their leading eight bytes. Each pass breaks ties using the pointers of the
    suffixes at later offsets. The refined pointers become the next pass's sort keys, so the sorted depth grows
    geometrically. The last offset overlaps the previous one so that sorting stops at exactly ``depth``.
    """
    pointer_bits = len(data).bit_length() or 1
    sorted_depth = min(8, depth)
    keys = sliding_uint64(data, ">") >> np.uint64(64 - 8 * sorted_depth)
    pointers = np.zeros(len(data) + depth, np.int64)
    suffixes = positions = np.arange(len(data))
    while len(suffixes):
        order = np.argsort(keys)
        suffixes = suffixes[order]
        bucket_bounds = run_bounds(keys[order])
        sizes = np.diff(bucket_bounds)
        pointers[suffixes] = np.repeat(positions[bucket_bounds[:-1]], sizes)
        if sorted_depth == depth:
            break
        is_tied = np.repeat(sizes > 1, sizes)
        suffixes = suffixes[is_tied]
        positions = positions[is_tied]
        next_depth = min(63 // pointer_bits * sorted_depth, depth)
        keys = pointers[suffixes]
        for offset in range(sorted_depth, next_depth, sorted_depth):
            keys = (
                keys << pointer_bits
                | pointers[suffixes + min(offset, next_depth - sorted_depth)]
            )
        sorted_depth = next_depth
    return pointers[: len(data)]


def _compute_repeated_spans(
    texts: DataFrame, min_bytes: int, bucket_snippets: int
) -> DataFrame:
    """Compute ``spans`` from the candidate windows minus the unique ones. Documents without spans are omitted."""
    candidates = materialize(_find_candidate_windows(texts, min_bytes), "suspects")
    snippets = _extract_snippets(
        join_annotations(texts, candidates, ROW_KEY, "inner"), min_bytes
    )
    unique_bounds = _collect_run_bounds(
        _find_unique_windows(
            _limit_bucket_sizes(snippets, min_bytes, bucket_snippets), min_bytes
        )
    )
    joined_df = candidates.join(
        unique_bounds.withColumnRenamed("bounds", "cleared"), ROW_KEY, "left"
    )
    repeated_bounds = _symmetric_difference(col("bounds"), coalesce("cleared", array()))
    spans = let(repeated_bounds, lambda bounds: _covered_spans(bounds, min_bytes))
    return joined_df.where(~col("bounds").eqNullSafe(col("cleared"))).select(
        *ROW_KEY, spans.alias("spans")
    )


def _find_candidate_windows(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return per-document bounds (see :func:`_collect_run_bounds`) of windows whose anchor hash is not unique."""

    def compute_anchor_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            for runs in _iter_anchor_runs(batch["text"], min_bytes):
                merged_bounds = run_bounds(runs.row, runs.bucket)
                first = merged_bounds[:-1]
                last = merged_bounds[1:] - 1
                anchor_counts = np.add.reduceat(runs.new, first)
                columns = {
                    "start": runs.start[first],
                    "end": runs.end[last],
                    "bucket": runs.bucket[first],
                }
                yield _build_keyed_batch(
                    batch, runs.row[first], **columns, count=anchor_counts
                )

    runs = materialize(
        map_texts(
            texts, compute_anchor_runs, f"{_RUN_SCHEMA}, bucket bigint, count bigint"
        ),
        "anchors",
    )
    bucket_sizes = runs.groupBy("bucket").agg(F.sum("count").alias("count"))
    candidate_buckets = materialize(bucket_sizes.where(col("count") > 1), "buckets")
    return _collect_run_bounds(
        skew_aware_join(
            runs.drop("count"),
            candidate_buckets.select("bucket"),
            ["bucket"],
            "left_semi",
            counts=candidate_buckets,
        )
    )


def _extract_snippets(candidates: DataFrame, min_bytes: int) -> DataFrame:
    """Extract the text of each run of candidate windows. Every window belongs to exactly one snippet."""

    def slice_snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            rows, starts, segments = [], [], []
            for row, (text, bounds) in enumerate(
                zip(batch["text"].to_pylist(), batch["bounds"].to_pylist())
            ):
                for start, end in batched(bounds, 2):
                    rows.append(row)
                    starts.append(start)
                    segments.append(text[start : end + min_bytes - 1])
            rows, starts = np.array(rows), np.array(starts)
            for runs in _iter_anchor_runs(pa.array(segments, pa.binary()), min_bytes):
                slices = zip(
                    runs.row.tolist(),
                    runs.start.tolist(),
                    (runs.end + min_bytes - 1).tolist(),
                )
                columns = {
                    "start": starts[runs.row] + runs.start,
                    "bucket": runs.bucket,
                    "lead": runs.lead,
                }
                yield _build_keyed_batch(
                    batch,
                    rows[runs.row],
                    **columns,
                    text=[segments[i][lo:hi] for i, lo, hi in slices],
                )

    return map_texts(candidates, slice_snippets, _SNIPPET_SCHEMA).withColumn(
        "copies", lit(1)
    )


def _limit_bucket_sizes(
    snippets: DataFrame, min_bytes: int, max_snippets: int
) -> DataFrame:
    """Deduplicate snippets, counting their ``copies``, and split buckets larger than ``max_snippets``.

    Only a snippet that occurs once can contain unique windows, so duplicates need not keep a valid position.
    """
    completed_dfs = []
    range_size = min_bytes - _anchor_length(min_bytes) + 1
    position_aggs = [F.min(name).alias(name) for name in (*ROW_KEY, "start")]
    while True:
        distinct_snippets = snippets.groupBy("bucket", "lead", "text").agg(
            F.sum("copies").alias("copies"), *position_aggs
        )
        distinct_snippets = materialize(distinct_snippets, "snippets")
        oversized_buckets, n_oversized = materialize_with_count(
            distinct_snippets.groupBy("bucket")
            .count()
            .where(col("count") > max_snippets),
            "buckets",
        )
        if not n_oversized or range_size == 1:
            return reduce(DataFrame.unionByName, completed_dfs, distinct_snippets)
        completed_dfs.append(
            skew_aware_join(
                distinct_snippets,
                oversized_buckets.select("bucket"),
                ["bucket"],
                "left_anti",
                counts=oversized_buckets,
            )
        )
        snippets_to_split = skew_aware_join(
            distinct_snippets,
            oversized_buckets.select("bucket"),
            ["bucket"],
            "left_semi",
            counts=oversized_buckets,
        )
        range_size = -(-range_size // _MAX_SPLIT_ROUNDS)
        snippets = _split_buckets(snippets_to_split, min_bytes, range_size)


def _split_buckets(snippets: DataFrame, min_bytes: int, range_size: int) -> DataFrame:
    """Rebucket windows by the q-gram common to all whose anchor falls in the same range of ``range_size`` offsets.

    A narrower range gives a longer q-gram. When ``range_size`` is 1, the q-gram is the entire window.
    """
    anchor_offset = col("lead")
    last_window = length("text") - min_bytes
    parts = sequence(
        floor((anchor_offset - last_window) / range_size),
        floor(anchor_offset / range_size),
    )
    range_start = col("part") * range_size
    first = greatest(anchor_offset - range_start - range_size + 1, lit(0))
    last = least(anchor_offset - range_start, last_window)
    common_qgram = substring(
        "text",
        (anchor_offset - range_start + 1).cast("int"),
        lit(min_bytes - range_size + 1),
    )
    return snippets.withColumn("part", explode(parts)).select(
        *ROW_KEY,
        (col("start") + first).alias("start"),
        xxhash64("bucket", "part", common_qgram).alias("bucket"),
        (anchor_offset - first).alias("lead"),
        substring(
            "text", (first + 1).cast("int"), (last - first + min_bytes).cast("int")
        ).alias("text"),
        "copies",
    )


def _find_unique_windows(snippets: DataFrame, min_bytes: int) -> DataFrame:
    """Sort each bucket's suffixes to depth ``min_bytes`` and return the runs of windows that occur only once."""

    def find_unique_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, together="bucket"):
            bucket_bounds = run_bounds(batch["bucket"].to_numpy())
            has_unique_snippet = np.logical_or.reduceat(
                batch["copies"].to_numpy() == 1, bucket_bounds[:-1]
            )
            if not has_unique_snippet.any():
                continue
            batch = batch.filter(np.repeat(has_unique_snippet, np.diff(bucket_bounds)))
            data, offsets = concat_text_bytes(batch["text"])
            window_counts = np.diff(offsets) - min_bytes + 1
            windows = concat_ranges(offsets[:-1], window_counts)
            rows = np.repeat(np.arange(len(batch)), window_counts)
            pointers = bucket_pointers(data, min_bytes)[windows]
            is_unique = (
                np.bincount(pointers, batch["copies"].to_numpy()[rows])[pointers] == 1
            )
            rows = rows[is_unique]
            positions = (
                windows[is_unique] - offsets[rows] + batch["start"].to_numpy()[rows]
            )
            runs = run_bounds(rows, positions - np.arange(len(positions)))
            yield _build_keyed_batch(
                batch,
                rows[runs[:-1]],
                start=positions[runs[:-1]],
                end=positions[runs[1:] - 1] + 1,
            )

    return (
        snippets.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(find_unique_runs, _RUN_SCHEMA)
    )


def _iter_anchor_runs(texts: pa.Array, min_bytes: int) -> Iterator[_AnchorRuns]:
    data, offsets = concat_text_bytes(texts)
    text_bounds = np.union1d(offsets, offsets - min_bytes + 1)
    previous_anchor = -1
    for base in range(0, len(data) - min_bytes + 1, _WINDOW_BATCH_SIZE):
        hashes, anchors = _find_anchors(
            data[base : base + _WINDOW_BATCH_SIZE + min_bytes - 1], min_bytes
        )
        batch_text_bounds = text_bounds[
            (text_bounds > base) & (text_bounds < base + len(anchors))
        ]
        split_points = np.union1d(run_bounds(anchors) + base, batch_text_bounds)
        rows = np.searchsorted(offsets, split_points[:-1], "right") - 1
        is_within_text = split_points[:-1] + min_bytes <= offsets[rows + 1]
        if not is_within_text.any():
            continue
        rows = rows[is_within_text]
        starts = split_points[:-1][is_within_text]
        ends = split_points[1:][is_within_text]
        anchors = anchors[starts - base] + base
        is_new = np.diff(anchors, prepend=previous_anchor) != 0
        previous_anchor = anchors[-1]
        yield _AnchorRuns(
            rows,
            starts - offsets[rows],
            ends - offsets[rows],
            hashes[anchors - base],
            anchors - starts,
            is_new,
        )


def _find_anchors(data: bytes, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every q-gram and the position of each window's leftmost minimum-hash q-gram."""
    q = _anchor_length(min_bytes)
    width = min(q, 8)
    hashes = (
        sliding_uint64(data)[: len(data) - width + 1] & np.uint64((1 << 8 * width) - 1)
    ) * GOLDEN_RATIO_64
    while width < q:
        step = min(width, q - width)
        hashes ^= hashes >> np.uint64(29)
        hashes = (hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:]) * GOLDEN_RATIO_64
        width += step
    hashes = hashes.view(np.int64)
    position_mask = (1 << (_WINDOW_BATCH_SIZE + min_bytes).bit_length()) - 1
    sliding_min = (hashes & ~position_mask) | np.arange(len(hashes))
    width = 1
    while width <= min_bytes - q:
        step = min(width, min_bytes - q + 1 - width)
        sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
        width += step
    return hashes, sliding_min & position_mask


def _anchor_length(min_bytes: int) -> int:
    return min(_ANCHOR_BYTES, (min_bytes + 1) // 2)


def _build_keyed_batch(
    batch: pa.RecordBatch, row_indices: np.ndarray, **columns
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(row_indices) for name in ROW_KEY} | columns
    )


def _collect_run_bounds(runs: DataFrame) -> DataFrame:
    """Aggregate each document's non-overlapping runs into sorted ``bounds`` of alternating starts and ends."""
    return runs.groupBy(*ROW_KEY).agg(
        _symmetric_difference(collect_set("start"), collect_set("end")).alias("bounds")
    )


def _symmetric_difference(left: Column, right: Column) -> Column:
    """Return the sorted symmetric difference of two arrays.

    Given starts and ends, this merges adjacent runs. Given two bounds arrays, it subtracts the inner runs
    from the outer ones.
    """
    return sort_array(concat(array_except(left, right), array_except(right, left)))


def _covered_spans(bounds: Column, min_bytes: int) -> Column:
    """Convert runs of windows to byte spans, merging runs that are less than one window apart."""

    def has_gap_before(index: Column) -> Column:
        return coalesce(
            get(bounds, index) - get(bounds, index - 1) >= min_bytes, lit(True)
        )

    starts = F.filter(bounds, lambda _, index: (index % 2 == 0) & has_gap_before(index))
    ends = F.filter(
        bounds, lambda _, index: (index % 2 == 1) & has_gap_before(index + 1)
    )
    spans = zip_with(
        starts, ends, lambda start, end: struct(start, end + min_bytes - 1)
    )
    return spans.cast("array<struct<start: int, end: int>>")
