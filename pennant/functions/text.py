"""Column expressions over text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pennant import vocab

# Characters Python's str.strip() treats as whitespace, as a Java regex class.
_SPACE_CLASS = r"[\s\p{Z}\x1c-\x1f\x85]"
_EDGE_SPACE = rf"^{_SPACE_CLASS}+|{_SPACE_CLASS}+$"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def strip_text(c: Column) -> Column:
    """Remove Unicode whitespace at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def ascii_lower(c: Column) -> Column:
    """Lowercase ASCII letters only; accented letters keep their case."""
    return F.translate(c, _UPPER, _LOWER)


def like_fragment(c: Column, fragment: str) -> Column:
    """``c`` contains ``fragment`` as SQL ``LIKE '%fragment%'`` with ASCII case folding.

    ``%`` and ``_`` in the fragment stay wildcards; a backslash is literal.
    """
    pattern = "%" + fragment.translate(str.maketrans(_UPPER, _LOWER)).replace("\\", "\\\\") + "%"
    return ascii_lower(c).like(pattern)


def is_all_digits(c: Column) -> Column:
    return c.rlike(r"^\p{Nd}+$")


def junk_player(c: Column, placeholder: str = vocab.ROSTER_PLACEHOLDER) -> Column:
    """True for a null, empty, all-digit or placeholder player name."""
    return c.isNull() | (c == "") | is_all_digits(c) | (c == placeholder)


def slugify(c: Column) -> Column:
    """Lowercase, turn each run of characters outside a-z0-9 into ``_``, trim ``_``."""
    return F.regexp_replace(F.regexp_replace(F.lower(c), "[^a-z0-9]+", "_"), "^_+|_+$", "")


def map_values(c: Column, mapping: dict[str, str] | tuple[tuple[str, str], ...]) -> Column:
    """Look ``c`` up in a literal map; null on a miss."""
    pairs = mapping.items() if isinstance(mapping, dict) else mapping
    items = dict(pairs)
    m = F.create_map(*[F.lit(x) for kv in items.items() for x in kv])
    return F.try_element_at(m, c)


def decade_of(year: Column) -> Column:
    """Year rounded down to a multiple of ten, as an integer."""
    return (F.floor(year / 10) * 10).cast("int")


def display_label(column: Column, labels: dict[str, str] | None = None) -> Column:
    """Chart label of a stat column: its report label when known, ``_`` as spaces, title case."""
    from pennant import vocab
    known = map_values(column, labels or vocab.REPORT_LABELS)
    return F.initcap(F.translate(F.coalesce(known, column), "_", " "))
