"""Preference pairs in chat format, for training on chosen and rejected replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>"  # around each turn: role, line break, text


def _turns(side: str) -> Column:
    turn = F.struct("turn", "role", "text")
    return F.array_sort(F.collect_set(F.when(F.col("side") == side, turn)))


def _header(turn: Column) -> Column:
    return F.concat(F.lit(BEGIN), F.coalesce(turn["role"], F.lit("user")), F.lit("\n"))


def _body(turn: Column) -> Column:
    # A text cannot end its own turn or begin another.
    return F.concat(F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|im_"), F.lit("<| im_")),
                    F.lit(END + "\n"))


def _segments(turn: Column) -> Column:
    return F.array(F.struct(_header(turn).alias("text"), F.lit(False).alias("learn")),
                   F.struct(_body(turn).alias("text"),
                            F.coalesce(turn["role"] == "assistant", F.lit(False)).alias("learn")))


def preference_examples(turns: DataFrame) -> DataFrame:
    """One row per pair: pair_id, ``prompt``, ``chosen`` and ``rejected``.

    ``turns`` has pair_id, side ('chosen' or 'rejected'), turn, role and text.
    The prompt is the longest run of first turns that both sides share, rendered
    once.  Each completion holds the other turns as segments (text, learn);
    only what the assistant says is to be learned.  Turns are in the order of
    ``turn``, then role and text, missing ones first; repeated rows count once,
    a missing role is the user's, a missing text is empty.  A side without
    turns, or one that the prompt covers, has no segments.  Rows with another
    side are left out; a missing pair_id is a pair of its own.
    """
    pairs = (turns.where(F.col("side").isin("chosen", "rejected")).groupBy("pair_id")
             .agg(_turns("chosen").alias("c"), _turns("rejected").alias("r"))
             .withColumn("both", F.least(F.size("c"), F.size("r")))
             .withColumn("shared", F.expr("""coalesce(array_min(filter(
                 sequence(1, both + 1), i -> i <= both AND NOT (
                     c[i - 1].role <=> r[i - 1].role AND c[i - 1].text <=> r[i - 1].text))) - 1, both)""")))

    def completion(side: str) -> Column:
        rest = F.slice(side, F.col("shared") + 1, F.size(side))
        return F.flatten(F.transform(rest, _segments))

    prompt = F.transform(F.slice("c", 1, F.col("shared")), lambda t: F.concat(_header(t), _body(t)))
    return pairs.select("pair_id", F.array_join(prompt, "").alias("prompt"),
                        completion("c").alias("chosen"), completion("r").alias("rejected"))
