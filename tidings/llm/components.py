"""Connected components whose rounds leave no shuffle files behind."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidings.llm.tables import written
from tidings.operators import components


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (a, b)."""
    return components.connected_components(edges, written)
