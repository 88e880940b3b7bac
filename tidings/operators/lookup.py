"""Lookup joins against dimension tables whose size is checked, not assumed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables up to this many rows are broadcast to every task.
BROADCAST_ROWS = 2_000_000


def lookup_join(facts: DataFrame, dim: DataFrame, key: str,
                broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Left-join ``facts`` to ``dim`` on ``key``, where ``dim`` has unique keys.

    The row count of ``facts`` never changes.  When ``dim`` is proven small
    (counted below ``broadcast_rows``) it is broadcast and the facts are not
    shuffled at all.  Otherwise the facts with a null key skip the join (they
    would all land in one shuffle partition), and the rest take a shuffled
    join whose hot keys adaptive execution splits.
    """
    dim_cols = [c for c in dim.columns if c != key]
    if dim.count() <= broadcast_rows:
        return facts.join(F.broadcast(dim), on=key, how="left")
    keyed = facts.where(F.col(key).isNotNull()).join(dim, on=key, how="left")
    unkeyed = facts.where(F.col(key).isNull())
    for c in dim_cols:
        unkeyed = unkeyed.withColumn(c, F.lit(None).cast(dim.schema[c].dataType))
    return keyed.unionByName(unkeyed)
