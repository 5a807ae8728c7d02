"""The cleaning chain shared by the batch and stream paths.

Each step is a narrow projection, so the whole chain compiles into one
whole-stage-codegen span with no exchange.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.counts import parse_count_compat, parse_count_exact
from postflow.schema import CLEANED_FIELDS, PLACEHOLDERS

COUNT_MODES = ("exact", "compat", "raw")


def nullify_placeholders(df: DataFrame, rules: Mapping[str, Sequence[str]] = PLACEHOLDERS) -> DataFrame:
    """Turn a value into NULL when it equals, exactly, a placeholder of its own column."""
    present = {c: vals for c, vals in rules.items() if c in df.columns}
    return df.withColumns(
        {c: F.when(F.col(c).isin(*vals), F.lit(None)).otherwise(F.col(c)) for c, vals in present.items()}
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns, giving NULL where a value does not fit instead of failing."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def project_columns(df: DataFrame, names: Sequence[str] = CLEANED_FIELDS, keep: Sequence[str] = ()) -> DataFrame:
    """Keep ``keep`` columns then ``names`` in this order; every other column is dropped."""
    return df.select(*keep, *names)


def parse_follower_count(df: DataFrame, mode: str = "exact", column: str = "follower_count") -> DataFrame:
    """Replace the follower count text by its number: BIGINT (exact), INT (compat) or unchanged (raw)."""
    if mode not in COUNT_MODES:
        raise ValueError(f"count mode must be one of {COUNT_MODES}, got {mode!r}")
    if mode == "raw":
        return df
    rule = parse_count_exact if mode == "exact" else parse_count_compat
    return df.withColumn(column, rule(F.col(column)))


def clean_posts(df: DataFrame, count_mode: str = "exact", keep: Sequence[str] = ()) -> DataFrame:
    """Decoded posts (wire field names) -> cleaned posts (serving column order).

    Placeholders become NULL, the follower count is parsed according to
    ``count_mode``, ``index`` becomes ``index_id`` and the columns are put in
    serving order after the ``keep`` columns.
    """
    out = nullify_placeholders(df)
    out = parse_follower_count(out, count_mode)
    out = cast_columns(out, {"index": "int", "downloaded": "int"})
    out = rename_columns(out, {"index": "index_id"})
    return project_columns(out, CLEANED_FIELDS, keep)
