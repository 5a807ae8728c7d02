"""Dealing documents out in ranges of their ids.

Documents of one range sit together in one task, and every id of a range is
smaller than every id of the next one. A NULL id orders before every number.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What a NULL id counts as.
LOWEST = -(1 << 63)


def range_bounds(docs: DataFrame, id_col: str, per_task: int = 2) -> np.ndarray:
    """The least ids of all ranges but the first: ``per_task`` ranges of about equal size per shuffle partition.

    Only these few ids, about as many as there are tasks, reach the driver.
    """
    n = per_task * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / n for i in range(1, n)]
    cuts = docs.select(F.percentile_approx(F.col(id_col).cast("bigint"), shares, 20 * n)).first()[0]
    return np.unique(np.array(cuts or [], dtype=np.int64))


def span_of(bounds: np.ndarray):
    """A column function from a key to the number of its range."""

    @F.pandas_udf("int")
    def span(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, key.to_numpy(), side="right").astype(np.int32))

    return span


def in_ranges(
    docs: DataFrame, id_col: str, text_col: str, bounds: np.ndarray, carry: list[str] | None = None
) -> DataFrame:
    """(span, key, doc_id, text[, carried]): each document with the number of its range.

    key is the id, NULL counted as lowest; ``carry`` names columns to take along in one struct.
    """
    doc_id = F.col(id_col).cast("bigint")
    rows = docs.select(
        F.coalesce(doc_id, F.lit(LOWEST)).alias("key"),
        doc_id.alias("doc_id"),
        F.col(text_col).cast("string").alias("text"),
        *([F.struct(*carry).alias("carried")] if carry else []),
    )
    return rows.select(span_of(bounds)("key").alias("span"), "*")
