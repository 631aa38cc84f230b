"""Text column helpers: missing-value tokens, trimming, flags and tags.

All helpers build Catalyst expressions, so they stay inside whole-stage
codegen; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that count as missing when they make up the whole field (case
# sensitive, no trimming).  These are the default missing-value markers of the
# CSV reader the releases were designed for.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Java regex classes used for trimming.  ``\s`` is ASCII white space (space,
# tab, line breaks); ``\p{Zs}`` is every Unicode space separator, including the
# no-break space.
_EDGE_SPACE = r"^\p{Zs}+|\p{Zs}+$"
_EDGE_WHITE = r"^[\s\p{Zs}]+|[\s\p{Zs}]+$"
# What Python's ``str.strip()`` removes: Unicode white space of every kind.
_EDGE_PY_WHITE = r"^[\s\p{Z}\x1c-\x1f\x85]+|[\s\p{Z}\x1c-\x1f\x85]+$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: Column | str) -> Column:
    """The field text, or null when it is one of the missing-value tokens."""
    c = col_(c)
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing Unicode space separators (not tabs)."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def trim_white(c: Column | str) -> Column:
    """Remove leading and trailing white space, spaces and tabs alike."""
    return F.regexp_replace(col_(c), _EDGE_WHITE, "")


def yes_flag(c: Column | str) -> Column:
    """True only for exactly ``Y`` or ``y``; everything else, null included, is false."""
    return F.coalesce(col_(c).isin("Y", "y"), F.lit(False))


def release_tag(c: Column | str) -> Column:
    """Text after the last ``-`` of a report id (the whole id if there is none)."""
    return F.substring_index(col_(c), "-", -1)


def hospital_name(c: Column | str) -> Column:
    """Hospital text without surrounding spaces, or null when nothing remains."""
    trimmed = trim_spaces(c)
    return F.when(trimmed != "", trimmed)


def hospitalised(c: Column | str) -> Column:
    """True exactly when a hospital name remains after trimming."""
    return hospital_name(c).isNotNull()


def normalize_header(c: Column | str) -> Column:
    """Header text → column name: strip, lower-case, spaces to ``_``, keep ``[a-z0-9_]``."""
    stripped = F.regexp_replace(col_(c), _EDGE_PY_WHITE, "")
    lowered = F.lower(stripped)
    return F.regexp_replace(F.replace(lowered, F.lit(" "), F.lit("_")), "[^a-z0-9_]", "")
