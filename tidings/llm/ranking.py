"""Positions in a global order, without bringing the rows to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.llm.tables import written


def with_place(df: DataFrame, order: list[Column], job: str) -> DataFrame:
    """``df`` with ``place``: 1 for the first row by ``order``, 2 for the next
    and so on.  Rows that tie wholly come in any order.

    The rows are dealt by ranges of ``order`` and numbered within each range;
    only one count per range is brought together.
    """
    dealt = written(df.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), job)
    before = dealt.groupBy("range").agg(F.count("*").alias("n")).select(
        "range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return (dealt.withColumn("within", within).join(F.broadcast(before), "range")
            .withColumn("place", F.col("before") + F.col("within")).drop("range", "within", "before"))
