"""Text clean-up for identifiers and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters (U+0020) only.

    Tabs and other white space stay, so a code led by a tab keeps it and later
    fails a lookup instead of silently matching.
    """
    return F.trim(F.col(c) if isinstance(c, str) else c)


def normalize_code(c: Column | str) -> Column:
    """Trim spaces, then upper-case by Unicode rules (``'straße'`` -> ``'STRASSE'``)."""
    return F.upper(trim_spaces(c))
