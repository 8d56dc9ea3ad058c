"""JSON values held as Spark VARIANT: parsing, kinds, ids, times and geometry text.

Raw lines are parsed once with ``try_parse_json``; every later test is a variant path
lookup in the JVM. ``schema_of_variant`` names the JSON kind of a value, which is how a
JSON null is told apart from an absent key and a number from numeric text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kind names ``schema_of_variant`` reports for JSON numbers.
_NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")

# Text that Python's int() and the station-id rule accept: optional spaces, sign, digits.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# ISO-8601 date and time, 'T' or a space between, optional fraction and UTC offset.
ISO_DATETIME_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?"
    r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)


# Closes the array that a text is wrapped in for parsing; no real text holds it after a comma.
_END = "\u241fend-of-text"


def parse(text: Column) -> Column:
    """Parse JSON text into a VARIANT; NULL for text that is not exactly one JSON value.

    Spark's JSON parser stops after the first complete value, so ``"a": 1}`` would parse as
    the string ``"a"``. The text is therefore parsed as the first of two array elements,
    the second being a mark: only a single, complete value leaves the mark in second place.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f', "{_END}"]'))).try_cast("array<variant>")
    whole = (F.size(pair) == 2) & (F.try_variant_get(F.get(pair, F.lit(1)), "$", "string") == _END)
    return F.when(whole, F.get(pair, F.lit(0)))


def field(v: Column, key: str) -> Column:
    """The value under a top-level key; SQL NULL when the key is absent."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def kind(v: Column) -> Column:
    """JSON kind of a variant: OBJECT, ARRAY, STRING, NUMBER, BOOLEAN or NULL (JSON null).

    SQL NULL when the value itself is absent.
    """
    head = F.regexp_extract(F.schema_of_variant(v), r"^[A-Z]+", 0)
    return (F.when(head.isin(*_NUMBER_KINDS), F.lit("NUMBER"))
            .when(head == "VOID", F.lit("NULL")).otherwise(head))


def text_is_object(text: Column) -> Column:
    """Whether JSON text (already known to parse) holds an object: its first token is ``{``.

    Cheaper than inspecting the parsed value, which walks the whole document.
    """
    return text.rlike(r"^[ \t\n\r]*\{")


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def object_keys(v: Column) -> Column:
    """Top-level keys of a JSON object (NULL for anything else)."""
    return F.map_keys(v.try_cast("map<string,variant>"))


def coerce_integer(v: Column) -> Column:
    """Integer the way Python's ``int()`` converts a JSON value, NULL when it cannot.

    Integers stay, numbers truncate toward zero, booleans give 1 or 0, and text of an
    optional sign and digits (surrounding spaces allowed) is read as an integer.
    """
    text = F.try_variant_get(v, "$", "string")
    from_text = F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast("bigint"))
    return F.when(F.schema_of_variant(v) == "STRING", from_text).otherwise(F.try_variant_get(v, "$", "bigint"))


def text_value(v: Column) -> Column:
    """A JSON string's text (NULL for JSON null, absent keys and other kinds)."""
    return F.when(kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def number_value(v: Column) -> Column:
    """A JSON number as a double (NULL for JSON null, absent keys and other kinds)."""
    return F.when(kind(v) == "NUMBER", F.try_variant_get(v, "$", "double"))


def iso_instant(text: Column) -> Column:
    """ISO-8601 date-time text as a UTC instant; no offset means UTC. NULL if unreadable."""
    cleaned = F.regexp_replace(text, ",", ".")
    return F.when(text.rlike(ISO_DATETIME_TEXT), cleaned.try_cast("timestamp"))


def json_text(v: Column) -> Column:
    """JSON text of a value; SQL NULL for an absent key or a JSON null.

    A value that is already a string is encoded again, as the loader stores it.
    """
    return F.when(v.isNotNull() & ~F.coalesce(F.is_variant_null(v), F.lit(False)), F.to_json(v))
