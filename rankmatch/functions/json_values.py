"""Typed access to fields of JSON text, telling numbers, strings and nulls apart.

``try_parse_json`` yields a variant (null for empty, truncated or otherwise invalid
JSON, including raw control characters inside strings); ``schema_of_variant`` of a
field names its JSON type. A field that is absent gives a SQL null, a JSON null
gives the type ``VOID``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parsed(text: Column) -> Column:
    """Variant of the text, or null when it is not valid JSON."""
    return F.try_parse_json(text)


def field(v: Column, name: str) -> Column:
    """The field as a variant; null when absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def kind(v: Column) -> Column:
    """JSON type name of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def is_number_kind(k: Column) -> Column:
    return (k == "BIGINT") | (k == "INT") | (k == "SMALLINT") | (k == "TINYINT") \
        | (k == "DOUBLE") | (k == "FLOAT") | k.startswith("DECIMAL")


def is_integer_kind(k: Column) -> Column:
    return (k == "BIGINT") | (k == "INT") | (k == "SMALLINT") | (k == "TINYINT") \
        | k.rlike(r"^DECIMAL\(\d+,0\)$")
