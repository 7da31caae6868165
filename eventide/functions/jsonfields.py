"""Typed access to fields of a JSON payload, kept inside the JVM.

A payload is parsed once into a VARIANT with ``try_parse_json`` (broken JSON,
single-quoted text and text after the value give NULL; of repeated keys the last
counts).  ``field_kind`` then tells a
missing field (NULL) from a JSON null (``VOID``) and from strings, numbers,
objects and arrays, so that validation can reject a present-but-wrong field
instead of silently nulling it as ``from_json`` would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

# Closes the list in which a payload is parsed.
END_MARK = "end of payload"


def as_items(payload: Column) -> Column:
    """The payload parsed as the first of two list items, NULL when that gives no JSON.

    The parser ignores what follows a complete value, so the second item, a mark, must be in its place.
    """
    return F.try_parse_json(F.concat(F.lit("["), payload, F.lit(f',"{END_MARK}"]')))


def is_alone(items: Column) -> Column:
    """True when the payload behind ``items`` is exactly one JSON value."""
    return F.coalesce(F.try_variant_get(items, "$[1]", "string") == END_MARK, F.lit(False))


def parse(payload: Column) -> Column:
    """Payload text as a VARIANT, NULL when the text is not exactly one JSON value."""
    items = as_items(payload)
    # A conditional would parse again for its result; here both parts are always taken, from one parse.
    return F.get(F.array(F.variant_get(items, "$[0]", "variant")), F.when(is_alone(items), 0))


def object_fields(items: Column, fields: str) -> Column:
    """The named fields of the payload behind ``items``, all taken in one pass over it.

    ``fields`` is a struct type.  A field is NULL when absent; as a string it also is when JSON null.
    The struct is NULL when the payload is not exactly one JSON object.
    """
    return F.when(is_alone(items), F.try_variant_get(items, "$[0]", fields))


def is_json_object(payload: Column, parsed: Column) -> Column:
    """True when the text parsed and its first non-blank character opens an object."""
    return parsed.isNotNull() & payload.rlike(r"^[ \t\r\n]*\{")


def field(parsed: Column, name: str) -> Column:
    """The field as a VARIANT: SQL NULL when absent, a VARIANT null when JSON null."""
    return F.variant_get(parsed, f"$.{name}", "variant")


def field_kind(parsed: Column, name: str) -> Column:
    """Type name of a field, as :func:`kind` gives it."""
    return kind(field(parsed, name))


def kind(value: Column) -> Column:
    """Type name of a field's value: NULL (absent), VOID (JSON null), STRING, BIGINT,
    DECIMAL(p,s), DOUBLE, BOOLEAN, OBJECT<...> or ARRAY<...>."""
    return F.schema_of_variant(value)


def is_number_kind(kind: Column) -> Column:
    return (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")


def is_absent_or_null(kind: Column) -> Column:
    return kind.isNull() | (kind == "VOID")


def text(value: Column) -> Column:
    """A field's value as text: strings as given, other scalars as their JSON text."""
    return F.try_variant_get(value, "$", "string")


def string_field(parsed: Column, name: str) -> Column:
    """A field as text, as :func:`text` gives it."""
    return F.try_variant_get(parsed, f"$.{name}", "string")


def id_text(payload: Column, value: Column, name: str, kind: Column) -> Column:
    """The value of field ``name`` as text, a number exactly as the payload writes it (``1.50``, ``1e3``)."""
    written = F.regexp_extract_all(payload, F.lit(rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    number = F.try_variant_get(value, "$", "double")
    same = F.filter(written, lambda digits: digits.try_cast("double") == number)
    return F.when(is_number_kind(kind), F.coalesce(F.try_element_at(same, F.lit(-1)), text(value))).otherwise(text(value))


def strict_string_field(parsed: Column, name: str, kind: Column) -> Column:
    """A field's text only when it is a JSON string, else NULL."""
    return F.when(kind == "STRING", string_field(parsed, name))


def int32(value: Column, kind: Column) -> Column:
    """A field's value as a 32-bit int, or NULL when it cannot be one.

    Integers are taken as they are, decimals are truncated toward zero, and a
    string is accepted only when it holds a plain integer.  Anything outside
    the 32-bit range gives NULL.
    """
    digits = text(value)
    return (
        F.when(kind == "BIGINT", F.try_variant_get(value, "$", "bigint").try_cast("int"))
        .when(kind.startswith("DECIMAL"), F.try_variant_get(value, "$", "decimal(38,18)").try_cast("int"))
        .when(kind == "DOUBLE", F.try_variant_get(value, "$", "double").try_cast("int"))
        .when((kind == "STRING") & digits.rlike(r"^[+-]?[0-9]+$"), digits.try_cast("int"))
    )


def int64_field(parsed: Column, name: str, kind: Column) -> Column:
    """A field as a 64-bit int when it is a JSON integer, else NULL."""
    return F.when(kind == "BIGINT", F.try_variant_get(parsed, f"$.{name}", "bigint"))


def double(value: Column, kind: Column) -> Column:
    """A field's value as a double when it is a JSON number, else NULL."""
    return F.when(is_number_kind(kind), F.try_variant_get(value, "$", "double"))


def count_map(value: Column) -> Column:
    """A field's value as ``map<string,bigint>`` when it is an object whose values are
    all JSON integers, else NULL."""
    entries = F.try_variant_get(value, "$", "map<string,variant>")
    all_ints = F.forall(F.map_values(entries), lambda v: F.schema_of_variant(v) == "BIGINT")
    return F.when(
        entries.isNotNull() & all_ints,
        F.transform_values(entries, lambda _k, v: F.variant_get(v, "$", "bigint")),
    )
