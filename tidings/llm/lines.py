"""Removal of repeated lines by overlapping windows of three."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.text import KEY, row_key

WINDOW = ["w1", "w2"]


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without repeated passages
    of three or more lines; ``removed_lines`` counts what each row lost.

    A window is three consecutive lines, compared exactly, at least one of
    them with a word.  Of equal windows anywhere in the table, the one with the
    smallest doc_id, then the one furthest up, stays; all lines that the others
    cover go.  Windows are judged on the input.  Texts of fewer than three
    lines, null texts and empty ones stay as they are.  Rows with equal doc_id
    and text count as one document.  An existing ``removed_lines`` is replaced.

    Only window hashes, each with its place, are shuffled to find repeats, and
    counts combine first; the join back has one row per window on one side, so
    a very common passage can be split over tasks.
    """
    rows = docs.select(F.struct("*").alias("row"), *row_key("doc_id", "text"))
    lines = F.split("row.text", "\n")
    windows = (
        rows.select(*KEY, F.col("row.doc_id").alias("doc_id"), lines.alias("lines"))
        .where(F.size("lines") >= 3)
        .select("doc_id", *KEY, F.explode(F.expr("""
            filter(transform(sequence(0, size(lines) - 3), i -> named_struct('at', i,
                'w1', xxhash64(lines[i], lines[i + 1], lines[i + 2]),
                'w2', xxhash64(1, lines[i], lines[i + 1], lines[i + 2]),
                'words', concat(lines[i], lines[i + 1], lines[i + 2]) RLIKE '[^\\\\x20\\\\x09-\\\\x0D]')),
            w -> w.words)""")).alias("w"))
        .select("w.w1", "w.w2", F.struct("doc_id", *KEY, "w.at").alias("place")))
    first = (windows.groupBy(*WINDOW).agg(F.min("place").alias("first"), F.max("place").alias("last"))
             .where("first != last").select(*WINDOW, "first"))
    covered = (windows.join(first, WINDOW).where("place != first")
               .groupBy("place.key", "place.key2").agg(F.collect_set("place.at").alias("starts")))
    kept = F.expr("""array_except(sequence(0, size(lines) - 1),
                                  flatten(transform(starts, s -> array(s, s + 1, s + 2))))""")
    return (rows.join(covered, KEY, "left").withColumn("lines", lines)
            .withColumn("kept", F.when(F.col("starts").isNotNull(), kept))
            .select(F.col("row").withField(
                "text", F.when(F.col("kept").isNull(), F.col("row.text"))
                .otherwise(F.expr("array_join(transform(kept, i -> lines[i]), '\n')")))
                .withField("removed_lines", F.when(F.col("kept").isNull(), 0)
                           .otherwise(F.size("lines") - F.size("kept"))).alias("row"))
            .select("row.*"))
