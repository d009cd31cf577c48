"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space (Java regex with UNICODE_CHARACTER_CLASS).
_WS = r"(?U)\s"


def collapse_spaces(col: Column) -> Column:
    """Strip surrounding white space and turn inner runs of white space into one space."""
    stripped = F.regexp_replace(col, rf"^{_WS}+|{_WS}+$", "")
    return F.regexp_replace(stripped, rf"{_WS}+", " ")


def normalise_term(col: Column) -> Column:
    """Search-term key: white space collapsed and Unicode lower case."""
    return F.lower(collapse_spaces(col))
