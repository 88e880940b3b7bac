"""Who mentions whom, and the standing of accounts in that network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.session import materialize

# A mention is '@' and a run of letters, digits or underscore, not inside a word.
MENTION_PATTERN = r"(?<![\p{L}\p{N}_])@([\p{L}\p{N}_]+)"
DAMPING = 0.85
STEPS = 8  # of the solver between two looks at its progress


def mentions(posts: DataFrame) -> DataFrame:
    """source, target and weight: in how many posts (ids) the first account
    mentions the second.  Handles are lower-cased; mentions of oneself don't count."""
    named = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(MENTION_PATTERN), F.lit(1)), F.lower))
    return (posts.where(F.col("user.screen_name").isNotNull())
            .select("id", F.lower("user.screen_name").alias("source"), F.explode(named).alias("target"))
            .where("source != target").distinct()
            .groupBy("source", "target").agg(F.count("*").alias("weight")))


def influence(edges: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """account, influence, mentions and mentioned_by of every account in
    ``edges`` (source, target, weight).

    Influence flows along mentions in proportion to their weights.  An account
    passes on 85 % of what it has; the rest, and all that accounts without
    mentions hold, is spread evenly.  It sums to 1.

    What is spread evenly only scales the result, so the solver adds up the
    flow that starts with 1 at every account and divides by the total at the
    end.  It stops when all flow still to come is below ``tolerance`` of the
    total.  Sums combine before they are shuffled, so an account that everybody
    mentions is no burden to one task.
    """
    totals = edges.groupBy(F.col("source").alias("from")).agg(F.sum("weight").alias("total"))
    flows = materialize(edges.join(totals, F.col("source") == F.col("from")).select(
        "source", "target", (DAMPING * F.col("weight") / F.col("total")).alias("share")), "influence")
    seen = (edges.select(F.col("target").alias("account"), "weight", F.lit(1).alias("by"))
            .union(edges.select("source", F.lit(0), F.lit(0))))
    accounts = materialize(seen.groupBy("account").agg(
        F.sum("weight").alias("mentions"), F.sum("by").alias("mentioned_by")), "influence")
    start = accounts.select("account", F.lit(1.0).alias("held"))
    held, total = start, float(accounts.count())
    while total:
        for _ in range(STEPS):
            passed = flows.join(held, F.col("source") == F.col("account")).select(
                F.col("target").alias("account"), (F.col("share") * F.col("held")).alias("held"))
            held = passed.union(start).groupBy("account").agg(F.sum("held").alias("held"))
        held = materialize(held, "influence")
        before, total = total, held.agg(F.sum("held")).first()[0] or 0.0
        # Every further round of steps brings at most this part of what the last one brought.
        rest = DAMPING**STEPS / (1 - DAMPING**STEPS)
        if (total - before) * rest <= tolerance * total:
            break
    return accounts.join(held, "account").select(
        "account", (F.col("held") / F.lit(total)).alias("influence"), "mentions", "mentioned_by")
