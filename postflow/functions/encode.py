"""JSON encodings of posts: one ASCII line for the topic, an indented document for the lake."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ASCII_OPTIONS = {"ignoreNullFields": "false", "writeNonAsciiCharacterAsCodePoint": "true"}
_PRETTY_OPTIONS = {**_ASCII_OPTIONS, "pretty": "true"}


def ascii_json(struct_col: Column) -> Column:
    """One line of pure-ASCII JSON; non-ASCII characters become \\u escapes, NULLs stay as null."""
    return F.to_json(struct_col, _ASCII_OPTIONS)


def indented_json(struct_col: Column) -> Column:
    """A flat struct as a JSON object with one key per line, indented by 4 spaces, ASCII only."""
    pretty = F.to_json(struct_col, _PRETTY_OPTIONS)
    # The pretty printer indents keys by 2 and writes ' : '; string values never hold raw newlines.
    return F.regexp_replace(pretty, r'(?m)^  ("(?:[^"\\]|\\.)*") : ', "    $1: ")


def json_string_literal(text: Column) -> Column:
    """A string as an ASCII JSON string literal, quotes included."""
    wrapped = F.to_json(F.struct(text.alias("v")), _ASCII_OPTIONS)
    return F.regexp_extract(wrapped, r'^\{"v":(.*)\}$', 1)


def _ascii_text(json: Column) -> Column:
    """JSON text with its non-ASCII characters as \\u escapes and all else unchanged."""
    # Writing it as a string escapes those characters, and quotes and backslashes once more: that is taken back.
    literal = json_string_literal(json)
    return F.regexp_replace(F.substring(literal, F.lit(2), F.length(literal) - 2), r'\\(["\\])', "$1")


def _indented(json: Column, depth: int) -> Column:
    """Compact JSON text laid out with one value per line, nested by 4 spaces from ``depth`` on."""
    pieces = F.regexp_extract_all(json, F.lit(r'"(?:[^"\\]|\\.)*"|\{\}|\[\]|[{}\[\],:]|[^{}\[\],:"]+'), F.lit(0))
    line = lambda levels: F.concat(F.lit("\n"), F.repeat(F.lit("    "), levels))

    def add(done: Column, piece: Column) -> Column:
        inner = done["depth"] + F.when(piece.isin("{", "["), 1).when(piece.isin("}", "]"), -1).otherwise(0)
        text = (
            F.when(piece.isin("{", "[", ","), F.concat(piece, line(inner)))
            .when(piece.isin("}", "]"), F.concat(line(inner), piece))
            .when(piece == ":", F.lit(": "))
            .otherwise(piece)
        )
        return F.struct(inner.alias("depth"), F.concat(done["text"], text).alias("text"))

    start = F.struct(F.lit(depth).alias("depth"), F.lit("").alias("text"))
    return F.aggregate(pieces, start, add, lambda done: done["text"])


def _variant_value_json(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    text = _ascii_text(F.to_json(value))
    return (
        F.when(kind == "STRING", json_string_literal(F.variant_get(value, "$", "string")))
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), _indented(text, 1))
        .otherwise(text)
    )


def indented_variant_object(v: Column) -> Column:
    """A parsed JSON object (VARIANT) as an indented document keeping every key and type."""
    entries = F.map_entries(F.try_variant_get(v, "$", "map<string,variant>"))
    lines = F.transform(
        entries,
        lambda e: F.concat(F.lit("    "), json_string_literal(e["key"]), F.lit(": "), _variant_value_json(e["value"])),
    )
    return F.concat(F.lit("{\n"), F.array_join(lines, ",\n"), F.lit("\n}"))
