"""Format conversations as training windows within a token budget, using only built-in Spark functions.

Window boundaries come from prefix sums of per-turn token counts. Each window contains the system turn, a short
history from the previous window, and its new turns. The loss mask covers only new assistant text, so each
reply contributes to the loss exactly once, even when it is repeated as history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    floor,
    greatest,
    isnull,
    lag,
    lead,
    least,
    length,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from rollbook.llm.chat_template import (
    BOS_TOKEN,
    ROLE_MARKERS,
    parse_turns,
    render_turn,
    unescape,
)
from rollbook.operators.keys import skew_aware_join
from rollbook.operators.ordering import OrderedGroups, running_sum
from rollbook.scratch import materialize, materialize_with_count

_MARKER_TOKENS = 2
_BYTES_PER_TOKEN = 3
_TURN_ORDER = ["unnumbered", "turn", "role", "text"]
# Values of the ``origin`` column, in their sort order within a section.
_SYSTEM_COPY, _HISTORY_COPY, _OWN = range(3)


def format_windows(
    conversations_df: DataFrame,
    budget: int = 2048,
    history: int = 256,
    tokens: Column | None = None,
    section_windows: int = 64,
) -> DataFrame:
    """Return one row per training window of ``conversations_df`` (``conv_id``, ``turn``, ``role``, ``text``).

    Output columns: ``conv_id``; ``section`` and ``window``, which order a conversation's windows; the formatted
    ``text``; ``loss_spans``, the ``start`` and exclusive ``end`` in code points of each new assistant text;
    ``n_repeated``, the number of leading turns repeated from an earlier window; ``n_tokens``; ``over_budget``; and
    ``is_whole``, which is true if the window contains the entire conversation.

    A window contains complete turns totaling at most ``budget`` tokens, including markers and up to ``history``
    tokens of preceding turns. A prompt stays with its reply if both fit. A leading ``system`` turn is prepended to
    every window. ``tokens`` is the token count of a row's text, estimated from its byte length by default. Long
    conversations are first split into sections of ``section_windows * budget`` tokens, so no task holds an entire one.

    Text is never truncated: a turn that does not fit alongside the system turn gets its own window, flagged
    ``over_budget``. A null text or role is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Null turn numbers sort last, ties are broken by role and then text, and duplicate rows are kept. Other
    columns are ignored, and empty input returns no rows.
    """
    if not 0 <= history < budget or section_windows < 1:
        raise ValueError(
            "history must be from 0 to below the budget, and section_windows must be positive"
        )
    token_estimate = ceil(octet_length("text") / _BYTES_PER_TOKEN)
    turns_df = conversations_df.select(
        struct("conv_id").alias("conversation"),
        isnull("turn").alias("unnumbered"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
        (
            greatest(token_estimate if tokens is None else tokens, lit(0))
            + _MARKER_TOKENS
        )
        .cast("long")
        .alias("tokens"),
    )
    sections_df = _aggregate_sections(
        _assign_sections(turns_df, section_windows * budget, history)
    )
    capacity = budget - 1
    sections_df = sections_df.withColumn("starts", _window_starts(capacity, history))
    ends = array_append(F.slice("starts", 2, size("starts")), col("total"))
    contents = zip_with(
        "starts", ends, lambda start, end: _window_turns(start, end, capacity, history)
    )
    is_only_section = (col("section") == 0) & (col("total") < section_windows * budget)
    is_whole = (is_only_section & (size("starts") == 1)).alias("is_whole")
    windows_df = sections_df.select(
        "conversation",
        "section",
        is_whole,
        posexplode(contents).alias("window", "content"),
    )

    window_turns = col("content.turns")
    start = col("content.start")
    n_tokens = aggregate(
        window_turns, lit(1).cast("long"), lambda acc, turn: acc + turn["tokens"]
    )
    return windows_df.select(
        "conversation.conv_id",
        "section",
        "window",
        concat(lit(BOS_TOKEN), array_join(window_turns["rendered"], "")).alias("text"),
        _loss_spans(window_turns, start).alias("loss_spans"),
        size(F.filter(window_turns, lambda turn: turn["start"] < start)).alias(
            "n_repeated"
        ),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget).alias("over_budget"),
        "is_whole",
    )


def parse_windows(windows_df: DataFrame) -> DataFrame:
    """Add each window's ``new_turns``, parsed from its text, and the unescaped ``loss_text`` from its loss spans."""
    new_turns = F.filter(
        parse_turns(col("text")), lambda _, index: index >= col("n_repeated")
    )
    span_texts = transform(
        "loss_spans",
        lambda span: substring("text", span["start"] + 1, span["end"] - span["start"]),
    )
    return windows_df.withColumns(
        {
            "new_turns": new_turns,
            "loss_text": array_join(transform(span_texts, unescape), ""),
        }
    )


def _assign_sections(
    turns_df: DataFrame, section_tokens: int, history: int
) -> DataFrame:
    """Add ``section`` and ``origin``. Only multi-section conversations require a distributed prefix sum."""
    sizes_df = turns_df.groupBy("conversation").agg(
        F.sum("tokens").alias("tokens"), count("*").alias("count")
    )
    long_sizes_df, long_count = materialize_with_count(
        sizes_df.where(col("tokens") > section_tokens), "conversations"
    )
    single_section_columns = {"section": lit(0).cast("long"), "origin": lit(_OWN)}
    if not long_count:
        return turns_df.withColumns(single_section_columns)
    short_df, long_df = (
        skew_aware_join(
            turns_df,
            long_sizes_df.select("conversation"),
            ["conversation"],
            how,
            long_sizes_df,
        )
        for how in ("anti", "semi")
    )
    return short_df.withColumns(single_section_columns).unionByName(
        _split_into_sections(long_df, section_tokens, history)
    )


def _split_into_sections(
    turns_df: DataFrame, section_tokens: int, history: int
) -> DataFrame:
    """Assign each turn to the section it starts in, and copy system and history turns into later sections."""
    groups = OrderedGroups.of(
        turns_df.groupBy(*turns_df.columns).count(),
        ["conversation"],
        [*_TURN_ORDER, "tokens"],
    )
    offsets_df = groups.with_columns(end=running_sum(col("tokens") * col("count"))).rows
    starts = sequence(
        col("end") - col("tokens") * col("count"), col("end") - 1, col("tokens")
    )
    assigned_df = offsets_df.select(*turns_df.columns, explode(starts).alias("start"))
    assigned_df = materialize(
        assigned_df.withColumn("section", floor(col("start") / section_tokens)), "turns"
    )

    is_system = (col("start") == 0) & (col("role") == "system")
    later_sections_df = (
        assigned_df.where(col("section") > 0)
        .select("conversation", "section")
        .distinct()
    )
    system_df = skew_aware_join(
        later_sections_df,
        assigned_df.where(is_system).drop("section"),
        ["conversation"],
        "inner",
    )
    history_df = assigned_df.withColumn("section", col("section") + 1)
    history_df = history_df.where(
        ~is_system & (col("start") >= col("section") * section_tokens - history)
    )
    original_df, system_df, history_df = (
        df.select(*turns_df.columns, "section", lit(origin).alias("origin"))
        for df, origin in (
            (assigned_df, _OWN),
            (system_df, _SYSTEM_COPY),
            (history_df, _HISTORY_COPY),
        )
    )
    return original_df.union(system_df).union(history_df)


def _aggregate_sections(turns_df: DataFrame) -> DataFrame:
    """Return one row per section with its ``turns``, their offsets, and the ``total`` and ``system`` token counts."""
    window_spec = Window.partitionBy("conversation", "section").orderBy(
        "origin", *_TURN_ORDER, "tokens"
    )
    end = F.sum("tokens").over(
        window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_target = col("role") == "assistant"
    reply_tokens = when(
        ~is_target, lead(when(is_target, col("tokens"))).over(window_spec)
    )
    offsets_df = turns_df.withColumns(
        {
            "start": end - col("tokens"),
            "reach": end + zeroifnull(reply_tokens),
            "is_target": is_target,
            "is_reply": is_target & ~lag(is_target, default=True).over(window_spec),
        }
    )
    is_first_turn = (col("section") == 0) & (col("start") == 0)
    is_system = (col("origin") == _SYSTEM_COPY) | (
        is_first_turn & (col("role") == "system")
    )
    rendered = render_turn(col("role"), col("text")).alias("rendered")
    turn = struct("start", "reach", "tokens", "is_target", "is_reply", rendered)
    sections_df = offsets_df.groupBy("conversation", "section").agg(
        sort_array(collect_list(turn)).alias("turns"),
        F.sum("tokens").alias("total"),
        zeroifnull(F.max(when(is_system, col("tokens")))).alias("system"),
        F.min(when(col("origin") == _OWN, col("start"))).alias("first_own"),
    )
    return sections_df.where(col("first_own").isNotNull())


def _window_starts(capacity: int, history: int) -> Column:
    """Return a section's window start offsets. A new window starts when a turn and its reply no longer fit."""

    def append_start_on_overflow(starts: Column, turn: Column) -> Column:
        start = element_at(starts, -1)
        # Prefer dropping history to separating a reply from its prompt.
        repeated_tokens = least(
            start, col("system") + when(turn["is_reply"], 0).otherwise(history)
        )
        overflows = (turn["start"] > greatest(start, "system")) & (
            repeated_tokens + turn["reach"] - start > capacity
        )
        return when(overflows, array_append(starts, turn["start"])).otherwise(starts)

    return aggregate("turns", array("first_own"), append_start_on_overflow)


def _window_turns(start: Column, end: Column, capacity: int, history: int) -> Column:
    """Select a window's ``turns``: the system turn, any history that fits, and new turns in ``[start, end)``."""
    history_start = least(
        start, greatest(start - history, end + col("system") - capacity)
    )
    turns = F.filter(
        "turns",
        lambda turn: (turn["start"] < col("system"))
        | turn["start"].between(history_start, end - 1),
    )
    return struct(start.alias("start"), turns.alias("turns"))


def _loss_spans(turns: Column, new_turns_start: Column) -> Column:
    opener_length, closer_length = map(len, ROLE_MARKERS["assistant"])

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = acc["chars"] + length(turn["rendered"])
        span = struct(
            (acc["chars"] + opener_length).alias("start"),
            (end - closer_length).alias("end"),
        )
        is_new_target = turn["is_target"] & (turn["start"] >= new_turns_start)
        spans = when(is_new_target, array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct(end.alias("chars"), spans.alias("spans"))

    acc_schema = "struct<chars: int, spans: array<struct<start: int, end: int>>>"
    return aggregate(
        turns, struct(lit(len(BOS_TOKEN)), array()).cast(acc_schema), accumulate_spans
    )["spans"]
