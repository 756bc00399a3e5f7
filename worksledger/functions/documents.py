"""Strict JSON parsing with Spark's VARIANT type.

The audits must distinguish missing keys from nulls and numbers from numeric strings, which a typed
struct cannot do. A variant preserves these distinctions and stores decimals exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from worksledger.functions import ColumnOrName, as_column, first_matching_label, let
from worksledger.functions.text import strip_byte_order_mark

# Spark's default JSON timestamp format has only millisecond precision.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

FRACTIONAL_NUMBER_PATTERN = (
    r"-?(?:0|[1-9][0-9]*)(?=[.eE])(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
)


def parse_document(text: ColumnOrName) -> Column:
    """Parse ``text`` as a variant, returning null unless it is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with its own hash appended as a sentinel. The sentinel is the second element only if
    the text is a single valid value.
    """
    sentinel = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["),
        strip_byte_order_mark(text),
        F.lit(","),
        sentinel.cast("string"),
        F.lit("]"),
    )
    return let(
        F.try_parse_json(wrapped_json),
        lambda parsed: F.when(
            member(parsed, "$[1]", "bigint") == sentinel, member(parsed, "$[0]")
        ),
    )


def member(document: ColumnOrName, path: str, schema: str = "variant") -> Column:
    """Extract the value at ``path`` as ``schema``. Any part that cannot be cast becomes null.

    When extracted as a variant, a JSON null is a value, so only a missing member yields SQL NULL.
    """
    return F.try_variant_get(document, path, schema)


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type: ``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``."""
    schema = F.schema_of_variant(value)
    return first_matching_label(
        {
            "string": schema == "STRING",
            "null": schema == "VOID",
            "boolean": schema == "BOOLEAN",
            "array": schema.startswith("ARRAY"),
            "object": schema.startswith("OBJECT"),
            "number": as_column(value).isNotNull(),
        }
    )


def is_object(document: ColumnOrName, path: str = "$") -> Column:
    return member(document, path, "struct<>").isNotNull()


def list_length(document: ColumnOrName, path: str) -> Column:
    """Return the length of the array at ``path``, or null if it is missing or not an array."""
    return F.array_size(member(document, path, "array<struct<>>"))


def text_member(document: ColumnOrName, path: str) -> Column:
    """Return the value at ``path`` if it is a JSON string, otherwise null."""
    return _member_if_type(document, path, "STRING", "string")


def boolean_member(document: ColumnOrName, path: str) -> Column:
    """Return the value at ``path`` if it is a JSON boolean, otherwise null."""
    return _member_if_type(document, path, "BOOLEAN", "boolean")


def integer_member(document: ColumnOrName, path: str) -> Column:
    """Return the value at ``path`` if it is an unquoted integer, otherwise null."""
    return _member_if_type(document, path, "BIGINT", "bigint")


def number_member(document: ColumnOrName, path: str) -> Column:
    """Return the value at ``path`` if it is an unquoted number, otherwise null."""
    return _member_if_type(document, path, "BIGINT|DECIMAL|DOUBLE", "decimal(38,18)")


def quote_fractions(text: ColumnOrName, prefix_pattern: Column) -> Column:
    """Quote fractional numbers that follow a match of ``prefix_pattern``.

    A variant reads ``7.0`` back as ``7``. Quoting preserves the original formatting of numbers used
    as codes or IDs.
    """
    # Check for a match first: matches are rare, and a regex with a literal prefix is much faster.
    needs_quoting = F.regexp_like(
        text, F.concat(prefix_pattern, F.lit(rf"\s*{FRACTIONAL_NUMBER_PATTERN}"))
    )
    pattern = F.concat(
        F.lit("("), prefix_pattern, F.lit(rf"\s*)({FRACTIONAL_NUMBER_PATTERN})")
    )
    return F.when(
        needs_quoting, F.regexp_replace(text, pattern, F.lit('$1"$2"'))
    ).otherwise(as_column(text))


def _member_if_type(
    document: ColumnOrName, path: str, variant_types: str, schema: str
) -> Column:
    type_matches = F.schema_of_variant(member(document, path)).rlike(
        f"^({variant_types})"
    )
    return F.when(type_matches, member(document, path, schema))
