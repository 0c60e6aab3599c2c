"""Helpers for JSON values stored as Spark variants.

Variants preserve distinctions that the source-specific rules depend on: a missing key is SQL null
while a JSON null is a value, and the number 1, the string "1" and ``true`` keep their own types.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.functions.numbers import parse_decimal, parse_integer

_END_SENTINEL = "end-of-text-5c1e9a7f"


def _parse_with_sentinel(text: Column | str) -> Column:
    # Spark's parser stops after the first value and would accept '{"a": 1} junk'. In the array
    # [text, sentinel], the sentinel is the second element only if the text is exactly one value.
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')))


def _has_sentinel(parsed: Column) -> Column:
    return F.try_variant_get(parsed, "$[1]", "string").eqNullSafe(_END_SENTINEL)


def is_json(text: Column | str) -> Column:
    """Check whether the text is exactly one valid JSON value; false for null."""
    return _has_sentinel(_parse_with_sentinel(text))


def parse_json(text: Column | str, shape: str = "variant") -> Column:
    """Parse text containing exactly one JSON value into the Spark type ``shape``.

    Returns null for invalid JSON. If a nested value does not match the schema, such as an array
    where a struct is expected, only that value becomes null.
    """
    parsed = F.array(_parse_with_sentinel(text))
    return F.transform(
        parsed, lambda x: F.when(_has_sentinel(x), F.try_variant_get(x, "$[0]", shape))
    )[0]


def build_object_schema(keys: Iterable[str]) -> str:
    """Build a DDL struct schema with one variant field per key."""
    return f"struct<{', '.join(f'{key}: variant' for key in keys)}>"


def get(value: Column | str, path: str = "$", shape: str = "variant") -> Column:
    """Extract the value at a JSON path as the Spark type ``shape``; null if it is missing or the cast fails."""
    return F.try_variant_get(value, path, shape)


def as_text(value: Column | str) -> Column:
    """Return strings unchanged and other values serialized as JSON; null if missing or JSON null."""
    return get(value, shape="string")


def is_present(value: Column | str) -> Column:
    """Check whether the value is neither missing nor JSON null."""
    return F.isnotnull(value) & ~F.is_variant_null(value)


def is_blank(value: Column | str) -> Column:
    """Check whether the value is missing, JSON null or an empty string."""
    return F.coalesce(as_text(value), F.lit("")) == ""


def as_string(value: Column | str) -> Column:
    """Return a JSON string unchanged; null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", as_text(value))


def as_label(value: Column | str) -> Column:
    """Return a JSON string or integer as a string; null for any other type."""
    # Integers that overflow 64 bits are stored as decimals.
    is_string_or_integer = F.schema_of_variant(value).rlike(
        r"^(?:STRING|BIGINT|DECIMAL\((?:19|[23]\d),0)"
    )
    return F.when(is_string_or_integer, as_text(value))


def is_number(value: Column | str) -> Column:
    """Check whether the value is a JSON number; null if missing."""
    return F.schema_of_variant(value).rlike("^(?:BIGINT|DECIMAL|DOUBLE)")


def as_number(value: Column | str) -> Column:
    """Cast a JSON number to double; null for any other type."""
    return F.when(is_number(value), get(value, shape="double"))


def as_whole(value: Column | str, *, truncate: bool = False) -> Column:
    """Cast a JSON number or integer string to bigint; null otherwise.

    Fractions are rounded half to even, or truncated toward zero if ``truncate`` is set.
    """
    text = as_text(value)
    number = parse_decimal(text) if truncate else F.bround(parse_decimal(text))
    return (
        F.when(F.schema_of_variant(value) == "BIGINT", get(value, shape="bigint"))
        .when(is_number(value), number.try_cast("bigint"))
        .otherwise(parse_integer(text))
    )


def type_name(value: Column | str) -> Column:
    """Return the JSON type of a non-missing value: 'object', 'array', 'string', 'number', 'boolean' or 'null'."""
    type_by_first_char = F.expr(
        """map('[', 'array', '"', 'string', 't', 'boolean', 'f', 'boolean', 'n', 'null')"""
    )
    return F.coalesce(
        F.when(get(value, shape="struct<>").isNotNull(), "object"),
        F.try_element_at(type_by_first_char, F.substring(F.to_json(value), 1, 1)),
        F.lit("number"),
    )
