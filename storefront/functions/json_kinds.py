"""Strict JSON inspection with Spark's variant type.

``try_parse_json`` is a strict parser (no single quotes, no byte-order mark, no
duplicate keys) that returns NULL instead of failing, and ``schema_of_variant``
names the JSON kind of any value.  Together they tell a string "7" from the
number 7, which Spark's lenient JSON reader cannot.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# ISO-8601 date-time: date, 'T', time with optional fraction, optional offset.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$"
INTEGER_TEXT = r"^-?\d+$"
NUMBER_TEXT = r"^-?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def parse(text: Column) -> Column:
    """Text to variant; NULL when the text is not exactly one JSON value.

    The parser stops after the first value and ignores what follows.  The text is
    therefore parsed as the first element of an array whose second is a digest of the
    text: anything before, after or between would break the array or shift the digest.
    """
    digest = F.sha2(text, 256)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    return F.when(F.try_variant_get(both, "$[1]", "string") == digest, field(both, "$[0]"))


def field(v: Column, path: str) -> Column:
    """Sub-value at a JSON path as a variant (NULL when absent)."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """JSON kind name: OBJECT<...>, ARRAY<...>, STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, VOID (JSON null), or NULL when the value is absent."""
    return F.schema_of_variant(v)


def is_object(k: Column) -> Column:
    return k.startswith("OBJECT")


def is_array(k: Column) -> Column:
    return k.startswith("ARRAY")


def is_integer(k: Column) -> Column:
    """A whole number that fits into 64 bits; larger ones are decimals of 19 digits or more."""
    return k.isin(*INTEGER_KINDS) | k.rlike(r"^DECIMAL\(1?\d,0\)$") & (k != "DECIMAL(19,0)")


def is_number(k: Column) -> Column:
    return k.isin(*INTEGER_KINDS, "DOUBLE", "FLOAT") | k.startswith("DECIMAL")


def is_string(k: Column) -> Column:
    return k == "STRING"


def is_present(k: Column) -> Column:
    """Present and not JSON null."""
    return k.isNotNull() & (k != "VOID")


def iso_timestamp_text(text: Column) -> Column:
    """True when the text is an ISO-8601 date-time that Spark can convert."""
    return text.rlike(ISO_TIMESTAMP) & F.try_to_timestamp(text).isNotNull()


def object_keys(text: Column) -> Column:
    """Top-level keys of a JSON object held as text."""
    return F.json_object_keys(text)
