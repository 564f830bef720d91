"""Decode a message value into typed article fields with native expressions.

The value is parsed once into a VARIANT (``try_parse_json``), which keeps
each member's JSON type. That is what the validity rules need: an id may be
a JSON string of ASCII digits or a JSON integer, but not ``123.0``, ``1e5``
or a boolean, and ``picture_count`` counts only when it is a JSON integer.
Everything stays inside whole-stage codegen; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON integer types as the variant schema reports them.
_INTEGRAL = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

# An id written as text: ASCII digits with an optional leading minus.
ID_TEXT_PATTERN = r"\A-?[0-9]+\z"

# Accepted crawl-time text: date, 'T' or space, time, optional fraction of up
# to six digits, optional zone offset (or Z); anything else reads as NULL.
CRAWLED_AT_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,6})?([+-][0-9]{2}:[0-9]{2}|Z)?\z"
)

# Reasons a message cannot become an article row, in the order they are tested.
REJECT_REASONS = ["null_value", "bad_json", "not_object", "missing_id", "bad_id"]


def value_text(value: Column) -> Column:
    """The message bytes as text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


# Closes the array a value is parsed in; a value that closes it early does not have this as its second element.
_END = "end of message value"


def parse_wrapped(value: Column) -> Column:
    """VARIANT of the array [value, end mark]; NULL when the value is not UTF-8 JSON text.

    The parser ignores what follows a complete document. Inside an array,
    text after the value is an error or one more element.
    """
    text = F.try_validate_utf8(value.cast("string"))
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))


def only_value(wrapped: Column) -> Column:
    """The value of a wrapped document as VARIANT; NULL unless it is the only one."""
    alone = ((F.try_variant_get(wrapped, "$[1]", "string") == _END)
             & F.variant_get(wrapped, "$[2]", "variant").isNull())
    return F.when(alone, F.variant_get(wrapped, "$[0]", "variant"))


def member(doc: Column, name: str) -> Column:
    """A member of a JSON object as VARIANT; SQL NULL when missing."""
    return F.variant_get(doc, f"$.{name}", "variant")


def json_type(node: Column) -> Column:
    return F.schema_of_variant(node)


def is_json_null(node: Column) -> Column:
    return node.isNull() | F.is_variant_null(node)


def text_member(doc: Column, name: str) -> Column:
    """A member as text: strings exactly, numbers and booleans as their JSON text."""
    node = member(doc, name)
    kind = json_type(node)
    nested = kind.startswith("OBJECT<") | kind.startswith("ARRAY<")
    return F.when(nested, F.to_json(node)).otherwise(F.try_variant_get(node, "$", "string"))


def int_member(doc: Column, name: str) -> Column:
    """A member kept only when it is a JSON integer within 32-bit range."""
    node = member(doc, name)
    return F.when(json_type(node).isin(*_INTEGRAL), F.try_variant_get(node, "$", "int"))


def id_member(doc: Column) -> Column:
    """The article id as BIGINT, or NULL unless it is valid.

    Valid: a JSON integer, or a JSON string of ASCII digits with an optional
    leading minus, in either case within the 64-bit range.
    """
    node = member(doc, "id")
    kind = json_type(node)
    as_text = F.try_variant_get(node, "$", "string")
    return (F.when(kind.isin(*_INTEGRAL), F.try_variant_get(node, "$", "bigint"))
            .when((kind == "STRING") & as_text.rlike(ID_TEXT_PATTERN),
                  as_text.try_cast("bigint")))


def parse_timestamp_text(text: Column) -> Column:
    """Crawl-time text to a UTC timestamp; unreadable forms give NULL."""
    return F.when(text.rlike(CRAWLED_AT_PATTERN), text.try_cast("timestamp"))


def reject_reason(value: Column, doc: Column) -> Column:
    """First reason the message cannot become an article row, else NULL."""
    node = member(doc, "id")
    return (F.when(value.isNull(), F.lit("null_value"))
            .when(doc.isNull(), F.lit("bad_json"))
            .when(~json_type(doc).startswith("OBJECT<"), F.lit("not_object"))
            .when(is_json_null(node), F.lit("missing_id"))
            .when(id_member(doc).isNull(), F.lit("bad_id")))
