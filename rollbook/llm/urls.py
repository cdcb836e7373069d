"""Column expressions for parsing URLs, tolerant of malformed crawler input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, btrim, lit, regexp_extract, split

from rollbook.functions.names import lowercase

# Matches an optional scheme and userinfo, the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"


def extract_host(url: Column) -> Column:
    """Return the lowercase host without userinfo, port or surrounding dots, or an empty string if there is none."""
    return btrim(lowercase(regexp_extract(url, _URL_PATTERN, 1)), lit("."))


def extract_path_segments(url: Column) -> Column:
    """Return the non-empty path segments, preserving case and excluding the query string and fragment."""
    return array_remove(split(regexp_extract(url, _URL_PATTERN, 2), "/"), "")
