"""Column -> Column building blocks, all built from Spark SQL functions."""

from postflow.functions.counts import parse_count_compat, parse_count_exact
from postflow.functions.encode import ascii_json, indented_json, indented_variant_object, json_string_literal
from postflow.functions.payload import decode_post, parse_payload
from postflow.functions.timeparts import utc_date, utc_hour, utc_minute

__all__ = [
    "ascii_json",
    "decode_post",
    "indented_json",
    "indented_variant_object",
    "json_string_literal",
    "parse_count_compat",
    "parse_count_exact",
    "parse_payload",
    "utc_date",
    "utc_hour",
    "utc_minute",
]
