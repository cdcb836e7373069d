"""The two username generation rules and their string normalization helpers."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    translate,
    trim,
)

# Translation tables for each rule: accented characters, followed by their ASCII replacements.
ACCENTED_CHARS = "áčćďđéěèíìňóôřŕšśťúůüýžź"
UNACCENTED_CHARS = "accddeeeiinoorrsstuuuyzz"
CZECH_ACCENTED_CHARS = "áčďéěíňóřšťúůýž"
CZECH_UNACCENTED_CHARS = "acdeeinorstuuyz"

SEPARATOR = "_"

# Uppercase letters with locale-specific lowercase mappings in Turkish, Azeri or Lithuanian.
_LOCALE_SENSITIVE_CAPITALS = "IJÌÍĨĮİ"

# Maps accented lowercase Latin letters to base letters. Stroked letters do not decompose, so they are listed explicitly.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, (*range(0xC0, 0x250), *range(0x1E00, 0x1F00)))
    if "a" <= (base := unicodedata.normalize("NFD", letter)[0]) <= "z"
} | {"đ": "d", "ł": "l", "ø": "o"}

UsernameRule = Callable[[Column | str, Column | str], Column]


def lowercase(name: Column | str) -> Column:
    """Apply locale-independent Unicode lowercasing. Spark's built-in ``lower`` depends on the JVM locale."""
    for capital in _LOCALE_SENSITIVE_CAPITALS:
        name = replace(name, lit(capital), lit(capital.lower()))
    return lower(name)


def fold_accents(name: Column | str) -> Column:
    """Strip accents from lowercase letters, then lowercase, so ``Černý`` becomes ``černy``."""
    return lowercase(translate(name, ACCENTED_CHARS, UNACCENTED_CHARS))


def fold_accents_lower_first(name: Column | str) -> Column:
    """Lowercase, then strip Czech accents, so ``Černý`` becomes ``cerny`` and ``ü`` is unchanged."""
    return translate(lowercase(name), CZECH_ACCENTED_CHARS, CZECH_UNACCENTED_CHARS)


def join_name_parts(*parts: Column | str) -> Column:
    """Join the parts with underscores, skipping nulls."""
    return concat_ws(SEPARATOR, *parts)


def collapse_whitespace(name: Column | str, unicode: bool = False) -> Column:
    """Replace each run of whitespace, including leading and trailing runs, with one underscore.

    Matches only ASCII whitespace by default. Set ``unicode`` to include Unicode whitespace such as no-break spaces.
    """
    return regexp_replace(name, r"(?U)\s+" if unicode else r"\s+", SEPARATOR)


def username(
    first: Column | str = "first_name", last: Column | str = "last_name"
) -> Column:
    """Build the username used by the daily load. Returns an empty string if both names are null."""
    return collapse_whitespace(fold_accents(join_name_parts(first, last)))


def username_lower_first(
    first: Column | str = "first_name", last: Column | str = "last_name"
) -> Column:
    """Build the alternative username, which also strips accents from capitals. Returns null if either name is null."""
    full_name = concat(first, lit(SEPARATOR), last)
    return collapse_whitespace(fold_accents_lower_first(full_name), unicode=True)


def normalize_for_matching(text: Column | str) -> Column:
    """Normalize text to lowercase, unaccented letters and digits for fuzzy matching. Returns null if none remain."""
    unaccented = translate(
        lowercase(text), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return nullif(regexp_replace(unaccented, r"[^\p{L}\p{N}]+", ""), lit(""))


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase an email address."""
    return lowercase(trim(email))


USERNAME_RULES: dict[str, UsernameRule] = {
    "standard": username,
    "lower-first": username_lower_first,
}
