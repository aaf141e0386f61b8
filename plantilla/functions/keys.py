"""Key tests. Keys are tested, never rewritten: joins use the raw value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_not_blank(c: str | Column) -> Column:
    """True when the key is not NULL and has a character other than U+0020.

    Only the plain space counts as blank: a tab, CR or non-breaking space
    makes a key non-blank. NULL yields NULL, which a filter drops.
    """
    return _col(c).rlike("[^ ]")


def is_blank(c: str | Column) -> Column:
    """True when the key is NULL, empty or only U+0020 spaces (never NULL)."""
    return F.coalesce(~is_not_blank(c), F.lit(True))


def loose_key(c: str | Column) -> Column:
    """The key with outer space, tab, CR and LF removed and A-Z lower-cased.

    Used only to *find* spelling variants of one key; other characters,
    inner spaces included, are kept, and non-ASCII letters keep their case.
    """
    stripped = F.trim(_col(c), F.lit(" \t\r\n"))
    return F.translate(stripped, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
