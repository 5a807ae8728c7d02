"""Decoding and validation of JSON post payloads.

A payload is parsed once into a VARIANT; every field is then read from the
variant, so the JSON text is never parsed twice and the whole path stays in
the JVM.

``decode_post`` is lenient: string fields keep a JSON string and turn any other
JSON value into its JSON text, integer fields take only JSON integers that fit
a 32-bit INT, anything missing becomes NULL. The strict rule of the publishing
API is ``operators.validate.with_validation``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.schema import INT_FIELDS, POST_FIELDS

# Optional minus sign and ASCII digits: the only text accepted for an integer field.
DIGITS = r"^-?[0-9]+\z"

# Follows the text inside an array, so that text which goes on after its first value is noticed.
# New in every session: no payload can contain it.
_LAST = uuid.uuid4().hex


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_payload(value: Column | str) -> Column:
    """Parse message bytes or text into a VARIANT; NULL when it is not one valid JSON value.

    Text after the value makes it invalid, and so does a key that an object repeats.
    """
    text = _col(value).cast(T.StringType())
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_LAST}"]')))
    # A lambda variable, so that the text is parsed once for both elements.
    whole = F.transform(
        F.array(parsed),
        lambda v: F.when(F.try_variant_get(v, "$[1]", "string") == _LAST, F.variant_get(v, "$[0]", "variant")),
    )
    return whole[0]


def field(v: Column, name: str) -> Column:
    """The value under an exact top-level key, as a VARIANT (SQL NULL when absent)."""
    return F.variant_get(v, f"$['{name}']", "variant")


def is_integer_schema(schema: Column) -> Column:
    """True for the VARIANT schema of a JSON integer literal: BIGINT, or a DECIMAL without fraction beyond 64 bits.

    Shorter decimals without fraction come from literals such as 1.0.
    """
    return schema.rlike(r"^(BIGINT|DECIMAL\((19|[23][0-9]),0\))\z")


def is_object(v: Column) -> Column:
    """True when the parsed payload is a JSON object (NULL payloads give false)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def object_entries(v: Column) -> Column:
    """A JSON object's top-level entries as MAP<STRING, VARIANT> (NULL when not an object)."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def _decoded_field(v: Column, name: str) -> Column:
    f = field(v, name)
    if name in INT_FIELDS:
        return F.when(is_integer_schema(F.schema_of_variant(f)), F.try_variant_get(f, "$", "int"))
    return F.try_variant_get(f, "$", "string")


def decode_fields(v: Column) -> dict[str, Column]:
    """Post decoding of a parsed payload, one Column per field in wire order."""
    return {name: _decoded_field(v, name) for name in POST_FIELDS}


def decode_post(v: Column) -> Column:
    """Post decoding as one struct of the 11 typed fields (fields NULL when not an object)."""
    return F.struct(*[c.alias(n) for n, c in decode_fields(v).items()])
