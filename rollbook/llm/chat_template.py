"""Chat template for rendering turns as training text and parsing them back.

A system, a user and an assistant turn look like this:

    <s>[SYSTEM]Be brief.[/SYSTEM][INST]Hello[/INST][REPLY]Hi.</s>

Any other role is rendered as ``[ROLE]tool[/ROLE]its text[/TURN]``. To prevent turn injection, control strings
in a text or role are escaped with a backslash after their first character. Control strings that already
have backslashes there get another one, which makes the escaping reversible.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    instr,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from rollbook.llm.frames import let

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_ROLE_OPEN = "[ROLE]"
_ROLE_CLOSE = "[/ROLE]"
_TURN_CLOSE = "[/TURN]"

_OPENERS, _CLOSERS = zip(*ROLE_MARKERS.values())
CONTROL_STRINGS = (
    BOS_TOKEN,
    *_OPENERS,
    *_CLOSERS,
    _ROLE_OPEN,
    _ROLE_CLOSE,
    _TURN_CLOSE,
)

# Matches the first character of a control string, escaped or not.
_CONTROL_START = "({})".format(
    "|".join(rf"{re.escape(s[0])}(?=\\*+{re.escape(s[1:])})" for s in CONTROL_STRINGS)
)
_TURN_END = "|".join(map(re.escape, (*_CLOSERS, _TURN_CLOSE)))


def escape(text: Column) -> Column:
    """Escape all control strings in ``text``."""
    return _replace_if_has_brackets(text, _CONTROL_START, r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return _replace_if_has_brackets(text, _CONTROL_START + r"\\", "$1")


def render_turn(role: Column, text: Column) -> Column:
    """Escape a turn's text and wrap it in its role markers."""
    custom_opener = concat(lit(_ROLE_OPEN), escape(role), lit(_ROLE_CLOSE))
    opener = coalesce(
        *(when(role == name, pair[0]) for name, pair in ROLE_MARKERS.items()),
        custom_opener,
    )
    closer = coalesce(
        *(when(role == name, pair[1]) for name, pair in ROLE_MARKERS.items()),
        lit(_TURN_CLOSE),
    )
    return concat(opener, escape(text), closer)


def parse_turns(formatted_text: Column) -> Column:
    """Parse formatted text into an array of turns, each with its original ``role`` and ``text``."""

    def parse_turn(raw_turn: Column) -> Column:
        known_roles = (
            when(raw_turn.startswith(pair[0]), name)
            for name, pair in ROLE_MARKERS.items()
        )
        custom_role = substr(
            substring_index(raw_turn, _ROLE_CLOSE, 1), lit(len(_ROLE_OPEN) + 1)
        )
        opener_end = when(raw_turn.startswith(_ROLE_OPEN), _ROLE_CLOSE).otherwise("]")
        text = substr(raw_turn, instr(raw_turn, opener_end) + length(opener_end))
        return struct(
            coalesce(*known_roles, unescape(custom_role)).alias("role"),
            let(text, unescape).alias("text"),
        )

    raw_turns = split(substr(formatted_text, lit(len(BOS_TOKEN) + 1)), _TURN_END)
    return transform(array_remove(raw_turns, ""), parse_turn)


def _replace_if_has_brackets(text: Column, pattern: str, replacement: str) -> Column:
    """Apply the replacement only if ``text`` contains ``<`` or ``[``, so most texts skip the regex."""
    return when(
        text.contains("<") | text.contains("["),
        regexp_replace(text, pattern, replacement),
    ).otherwise(text)
