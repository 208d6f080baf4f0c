"""Strict JSON access on message text, built on Spark's Variant type.

``try_parse_json`` accepts exactly RFC 8259 JSON (no single quotes, NaN,
Infinity or comments), ignores text after the first complete value and, with
``spark.sql.variant.allowDuplicateKeys``, keeps the last of repeated member
names. Field tests look at the variant's own type before any cast, because a
cast to double would also accept quoted numbers and booleans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def parse(text: Column) -> Column:
    """The message as a variant; null when it is not readable JSON."""
    return F.try_parse_json(text)


def is_object(v: Column) -> Column:
    """True when a parsed value is a JSON object (null when unparsable)."""
    return F.schema_of_variant(v).startswith("OBJECT")


def is_object_text(text: Column, v: Column) -> Column:
    """True when a text that was parsed as ``v`` is a JSON object: its first
    character tells, which is cheaper than describing the whole value."""
    return F.coalesce(v.isNotNull() & F.ltrim(text, F.lit(" \t\r\n")).startswith("{"), F.lit(False))


def member(v: Column, name: str) -> Column:
    """A member of an object as a variant; SQL null when absent."""
    return F.variant_get(v, f"$.{name}", "variant")


def is_absent_or_null(m: Column) -> Column:
    """A member that is absent or JSON null."""
    return m.isNull() | F.is_variant_null(m)


def variant_type(m: Column) -> Column:
    return F.schema_of_variant(m)


def is_number(m_type: Column) -> Column:
    return m_type.rlike(_NUMBER_TYPES)


def text(m: Column) -> Column:
    """The text of a JSON value: strings as they are, integers as digits,
    booleans as true/false, and arrays and objects as the empty string.

    Only a value whose string form starts with '[' or '{' can be a container,
    so the variant's type is looked up for those alone."""
    s = F.try_variant_get(m, "$", "string")
    maybe_container = F.substring(s, 1, 1).isin("[", "{")
    container = F.schema_of_variant(m).startswith("ARRAY") | F.schema_of_variant(m).startswith("OBJECT")
    return (
        F.when(m.isNull() | F.is_variant_null(m), F.lit(None).cast("string"))
        .when(maybe_container & container, F.lit(""))
        .otherwise(s)
    )


def plain_text(s: Column, v: Column, name: str) -> Column:
    """The text of a member whose value as a string is ``s``: the same, but
    empty for arrays and objects."""
    container = F.schema_of_variant(member(v, name)).rlike("^(ARRAY|OBJECT)")
    return F.when(F.substring(s, 1, 1).isin("[", "{") & container, F.lit("")).otherwise(s)


def number(m: Column) -> Column:
    """A JSON number as a double (call only where the type is a number)."""
    return F.try_variant_get(m, "$", "double")
