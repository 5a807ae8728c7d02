"""Split payloads into accepted typed posts and a quarantine with reasons.

Validation is laid out as successive projections: parse once, take each
field's VARIANT once, classify each field once, then derive reasons and typed
values from those columns. Spark keeps a projection separate when collapsing
it would repeat a costly expression, so nothing is parsed or classified twice
per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.functions.payload import DIGITS, field, is_integer_schema, parse_payload
from postflow.operators.rows import where_computed
from postflow.schema import INT_FIELDS, POST_FIELDS


def _reason_and_value(name: str) -> tuple[Column, Column]:
    f, s = F.col(f"_f_{name}"), F.col(f"_s_{name}")
    absent = f.isNull()
    null = s == "VOID"
    if name in INT_FIELDS:
        integer = is_integer_schema(s)
        as_int = F.try_variant_get(f, "$", "int")
        text = F.try_variant_get(f, "$", "string")
        from_text = text.try_cast("int")
        reason = (
            F.when(absent, F.lit(f"missing:{name}"))
            .when(null, F.lit(f"null:{name}"))
            .when(integer, F.when(as_int.isNull(), F.lit(f"range:{name}")))
            .when(s == "STRING", F.when(~text.rlike(DIGITS), F.lit(f"type:{name}")).when(from_text.isNull(), F.lit(f"range:{name}")))
            .otherwise(F.lit(f"type:{name}"))
        )
        value = F.when(integer, as_int).when(s == "STRING", from_text)
        return reason, value
    reason = (
        F.when(absent, F.lit(f"missing:{name}"))
        .when(null, F.lit(f"null:{name}"))
        .when(s != "STRING", F.lit(f"type:{name}"))
    )
    return reason, F.try_variant_get(f, "$", "string")


def with_validation(df: DataFrame, payload_col: str, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns, then accepted, reasons and the 11 typed fields (NULL when rejected).

    reasons is sorted and empty exactly when accepted: 'malformed' (NULL,
    empty or invalid JSON), 'not_object', else per failing field
    'missing:F', 'null:F', 'type:F' or 'range:F'.

    Filter the result with ``rows.where_computed`` (or write it first, see
    ``write_validated``): a plain ``where`` on ``accepted`` is pushed below
    these projections and re-validates every row inside the filter.
    """
    keep = list(keep)
    parsed = df.select(*keep, parse_payload(F.col(payload_col)).alias("_v"))
    fields = parsed.select(
        *keep,
        "_v",
        F.schema_of_variant("_v").startswith("OBJECT").alias("_object"),
        *[field(F.col("_v"), n).alias(f"_f_{n}") for n in POST_FIELDS],
    )
    kinds = fields.select(
        *keep,
        F.col("_v").isNull().alias("_malformed"),
        "_object",
        *[F.col(f"_f_{n}") for n in POST_FIELDS],
        *[F.schema_of_variant(f"_f_{n}").alias(f"_s_{n}") for n in POST_FIELDS],
    )
    checks = {n: _reason_and_value(n) for n in POST_FIELDS}
    checked = kinds.select(
        *keep,
        "_malformed",
        "_object",
        *[r.alias(f"_r_{n}") for n, (r, _) in checks.items()],
        *[v.alias(f"_t_{n}") for n, (_, v) in checks.items()],
    )
    reasons = (
        F.when(F.col("_malformed"), F.array(F.lit("malformed")))
        .when(~F.col("_object"), F.array(F.lit("not_object")))
        .otherwise(F.array_sort(F.array_compact(F.array(*[F.col(f"_r_{n}") for n in POST_FIELDS]))))
    )
    with_reasons = checked.select(*keep, reasons.alias("reasons"), *[F.col(f"_t_{n}") for n in POST_FIELDS])
    accepted = F.size("reasons") == 0
    return with_reasons.select(
        *keep,
        accepted.alias("accepted"),
        "reasons",
        *[F.when(accepted, F.col(f"_t_{n}")).alias(n) for n in POST_FIELDS],
    )


def split_valid(df: DataFrame, payload_col: str, keep: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with typed fields, rejected rows with reasons and the payload unchanged).

    Both come from one validated projection; persist or write the input first
    when both are consumed, so the payload is parsed once.
    """
    cols = [c for c in keep if c != payload_col]
    checked = with_validation(df, payload_col, [*cols, payload_col])
    accepted = where_computed(checked, F.col("accepted")).select(*cols, *POST_FIELDS)
    rejected = where_computed(checked, ~F.col("accepted")).select(*cols, "reasons", payload_col)
    return accepted, rejected


def write_validated(checked: DataFrame, path: str) -> DataFrame:
    """Write validated rows once, split by ``accepted`` into two folders, and return the written table.

    ``<path>/accepted=false`` is the quarantine (rejected rows with their
    reasons); ``<path>/accepted=true`` holds the typed accepted rows. A filter
    on ``accepted`` over the returned table reads only the matching folder.
    """
    checked.write.mode("errorifexists").partitionBy("accepted").parquet(path)
    fields = [f for f in checked.schema.fields if f.name != "accepted"]
    schema = T.StructType([*fields, T.StructField("accepted", T.BooleanType())])
    return checked.sparkSession.read.schema(schema).parquet(path).select(*checked.columns)
