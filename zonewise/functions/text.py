"""Normalise manually entered names for display and matching."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    lower,
    nullif,
    regexp_replace,
    substr,
    substring,
    translate,
    upper,
)

NO_BREAK_SPACES = "\N{NO-BREAK SPACE}\N{FIGURE SPACE}\N{NARROW NO-BREAK SPACE}"
WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in NO_BREAK_SPACES
)

_COMBINING_ACCENTS = "".join(map(chr, range(0x0300, 0x0370)))


def _build_accent_map() -> dict[str, str]:
    """Map each accented upper-case letter to its base letter using Unicode NFD decomposition."""
    decomposed = (
        (c, unicodedata.normalize("NFD", c))
        for c in map(chr, range(0xC0, 0x2000))
        if c.isupper()
    )
    return {c: parts[0] for c, parts in decomposed if len(parts) > 1}


_KEY_REPLACEMENTS = _build_accent_map() | dict.fromkeys(WHITE_SPACE, " ")


def trim(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Spark's built-in ``trim`` would leave tabs and line breaks."""
    return btrim(text, lit(WHITE_SPACE))


def blank_to_null(text: Column | str) -> Column:
    """Replace the empty string with null."""
    return nullif(text, lit(""))


def sentence_case(text: Column | str) -> Column:
    """The display form of a name: ``' ALTO DA GLÓRIA'`` gives ``'Alto da glória'``."""
    trimmed = trim(text)
    return concat(upper(substring(trimmed, 1, 1)), lower(substr(trimmed, lit(2))))


def name_key(text: Column | str) -> Column:
    """Normalise a name into a join key: upper case, unaccented and single-spaced; null when blank."""
    # translate() deletes the characters that have no replacement, here the combining accents.
    unaccented = translate(
        upper(trim(text)),
        "".join(_KEY_REPLACEMENTS) + _COMBINING_ACCENTS,
        "".join(_KEY_REPLACEMENTS.values()),
    )
    return blank_to_null(regexp_replace(unaccented, "  +", " "))


def contains_any(text: Column | str, *keywords: str) -> Column:
    """Return whether the text contains any of the keywords, ignoring case but not accents or spacing."""
    has_match = lit(False)
    for keyword in keywords:
        has_match |= lower(text).contains(keyword.lower())
    return has_match
