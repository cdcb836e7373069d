"""Filter captures using the blocklists and allowlists in effect at each capture's fetch time.

Domains change owners and lists are corrected, so the current list misclassifies old captures. Timestamped entries
are converted to validity intervals, and an as-of join finds the active interval for each capture. The join sorts
captures and intervals into one timeline per pattern, so its cost scales with the sum of their sizes rather than
the product. A skewed host, e.g. one with a third of all captures, is spread over a proportional number of tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    explode,
    isnull,
    least,
    length,
    lit,
    max_by,
    sequence,
    size,
    split,
    struct,
    substring_index,
)

from rollbook.llm.frames import ROW_KEY, join_annotations, row_key
from rollbook.llm.urls import extract_host, extract_path_segments
from rollbook.operators.keys import skew_aware_join
from rollbook.operators.ordering import OrderedGroups, group_lead, last_non_null
from rollbook.scratch import materialize, materialize_with_metrics

# Valid actions in ascending precedence, which breaks ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries to rows of ``pattern``, ``action``, ``valid_from`` and ``valid_to`` (exclusive, or null).

    Each entry has a ``pattern`` (a domain with an optional path), an ``action`` from ``ACTIONS``, a ``listed_at``
    timestamp and an optional ``expires_at``. It is valid until it expires or a later entry for its pattern replaces it.
    Entries without a host, a timestamp or a known action are ignored. Duplicates are merged, keeping the latest expiry.
    """
    expiry = col("expires_at") if "expires_at" in entries.columns else lit(None)
    normalized = entries.where(extract_host(col("pattern")) != "").select(
        _build_pattern(
            extract_host(col("pattern")), extract_path_segments(col("pattern"))
        ).alias("pattern"),
        col("listed_at").cast("timestamp_ntz").alias("valid_from"),
        array_position(lit(list(ACTIONS)), col("action")).alias("precedence"),
        "action",
        expiry.cast("timestamp_ntz").alias("expires_at"),
    )
    top_entry = F.max(
        struct("precedence", isnull("expires_at"), "expires_at", "action")
    ).alias("entry")
    changes = normalized.where(col("valid_from").isNotNull() & (col("precedence") > 0))
    changes = changes.groupBy("pattern", "valid_from").agg(top_entry)
    changes = changes.select(
        "pattern", "valid_from", "entry.action", "entry.expires_at"
    )
    history = OrderedGroups.of(changes, ["pattern"], ["valid_from"]).with_columns(
        next=group_lead(col("valid_from"))
    )
    valid_to = least("next", "expires_at").alias("valid_to")
    intervals = history.rows.select("pattern", "action", "valid_from", valid_to)
    return intervals.where(
        (col("action") != "remove")
        & _is_unexpired_at(col("valid_to"), col("valid_from"))
    )


def flag_blocked_captures(
    captures: DataFrame,
    entries: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    time_col: str = "fetched_at",
) -> DataFrame:
    """Add ``blocked``, plus the ``pattern``, ``action`` and ``valid_from`` of the best matching entry, if any.

    A pattern matches its domain, all subdomains, and paths that start with its complete path segments. Among
    the intervals from :func:`build_validity_intervals` that match at fetch time, the longest domain takes
    precedence, then the longest path, so a page can be allowed on a blocked site. An entry takes effect at
    its ``listed_at`` timestamp, inclusive.

    A capture with a null or unparseable URL, or a null timestamp, matches nothing and is not blocked. URLs may
    be of any length. Duplicate rows and rows with a null id are evaluated like any other. Existing columns pass
    through, except that any named like the four output columns are overwritten. An empty list blocks nothing,
    and an empty input returns no rows.
    """
    domain = substring_index("pattern", "/", 1)
    path = extract_path_segments(col("pattern"))
    depth_metrics = {
        "labels": F.max(size(split(domain, r"\."))),
        "segments": F.max(size(path)),
    }
    intervals, max_depths = materialize_with_metrics(
        build_validity_intervals(entries), "intervals", **depth_metrics
    )

    key_cols = row_key(id_col, url_col, time_col)
    fetch_time = col(time_col).cast("timestamp_ntz").alias("at")
    probes = captures.select(*key_cols, fetch_time, col(url_col).alias("url")).where(
        col("at").isNotNull()
    )
    probes = _explode_candidate_patterns(
        probes, max_depths["labels"] or 1, max_depths["segments"] or 0
    )
    listed_patterns = materialize(intervals.select("pattern").distinct(), "patterns")
    probes = skew_aware_join(
        probes, listed_patterns, ["pattern"], "left_semi"
    ).distinct()

    specificity = struct(length(domain), length("pattern"))
    best_match = max_by(
        struct("pattern", "entry.action", "entry.valid_from"), specificity
    ).alias("deciding")
    matches = _as_of_join(probes, intervals).groupBy(*ROW_KEY).agg(best_match)
    row = col("row").withField("blocked", col("deciding.action").eqNullSafe("block"))
    for name in ("pattern", "action", "valid_from"):
        row = row.withField(name, col("deciding")[name])
    annotated = join_annotations(
        captures.select(*key_cols, struct("*").alias("row")), matches, ROW_KEY
    )
    return annotated.select(row.alias("row")).select("row.*")


def _explode_candidate_patterns(
    captures: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Return one row per pattern that could match ``url``, up to the list's maximum domain and path depths."""
    parts = captures.select(
        *ROW_KEY,
        "at",
        split(extract_host(col("url")), r"\.").alias("host"),
        extract_path_segments(col("url")).alias("path"),
    )
    parts = parts.withColumn(
        "labels", explode(sequence(lit(1), least(size("host"), lit(max_labels))))
    )
    parts = parts.withColumn(
        "segments", explode(sequence(lit(0), least(size("path"), lit(max_segments))))
    )
    domain = array_join(F.slice("host", -col("labels"), "labels"), ".")
    pattern = _build_pattern(domain, F.slice("path", 1, "segments")).alias("pattern")
    return parts.where(col("host").isNotNull()).select(*ROW_KEY, "at", pattern)


def _as_of_join(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add ``entry``, the interval active for each probe's ``pattern`` at time ``at``. Drop unmatched probes."""
    entry = struct("action", "valid_from", "valid_to").alias("opening")
    interval_starts = intervals.select("pattern", col("valid_from").alias("at"), entry)
    # An interval start has a null row key, so it sorts before probes with the same timestamp.
    timeline = OrderedGroups.of(
        probes.unionByName(interval_starts, allowMissingColumns=True),
        ["pattern"],
        ["at", *ROW_KEY],
    )
    joined = timeline.with_columns(entry=last_non_null(col("opening"))).rows
    is_active = col("entry").isNotNull() & _is_unexpired_at(
        col("entry.valid_to"), col("at")
    )
    return joined.where(col("opening").isNull() & is_active)


def _build_pattern(domain: Column, segments: Column) -> Column:
    return concat_ws("/", domain, segments)


def _is_unexpired_at(valid_to: Column, timestamp: Column) -> Column:
    return valid_to.isNull() | (timestamp < valid_to)
