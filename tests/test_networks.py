"""Influence and copy campaigns against dense and brute-force versions."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidings.operators import influence
from tidings.operators.components import connected_components
from tidings.plans import inputs, posts


def plain_influence(rows):
    """rows: (id, author, text); solves the equations as one dense system."""
    seen = {(i, a.lower(), m.lower()) for i, a, t in rows if a is not None
            for m in re.findall(r"(?<!\w)@(\w+)", t) if m.lower() != a.lower()}
    names = sorted({x for _, a, b in seen for x in (a, b)})
    at, n = {x: i for i, x in enumerate(names)}, len(names)
    weight = np.zeros((n, n))
    for _, a, b in seen:
        weight[at[a], at[b]] += 1
    total = weight.sum(axis=1, keepdims=True)
    flow = np.where(total > 0, weight / np.maximum(total, 1), 1 / n)
    result = np.linalg.solve(np.eye(n) - 0.85 * flow.T, np.full(n, 0.15 / n))
    return {x: (result[i], int(weight[:, i].sum()), int((weight[:, i] > 0).sum())) for x, i in at.items()}


def check_influence(got, want):
    assert {r.account for r in got} == set(want) and abs(sum(r.influence for r in got) - 1) < 1e-9
    for r in got:
        assert (r.mentions, r.mentioned_by) == want[r.account][1:]
        assert r.influence == pytest.approx(want[r.account][0], rel=1e-7)


def test_influence_of_made_up_accounts(spark):
    rows = [(1, "Ann", "@bob and @BOB, mail x@cat"), (1, "ann", "@bob again"), (2, "bob", "(@cat) @@dan @ann"),
            (3, "cat", "@ann @cat"), (4, None, "@ann"), (5, "eve", "no one"), (6, "ann", "é@bob ü@dan @bob")]
    table = spark.createDataFrame(rows, "id bigint, name string, text string").select(
        "id", "text", F.struct(F.col("name").alias("screen_name")).alias("user"))
    check_influence(influence.influence(influence.mentions(table)).collect(), plain_influence(rows))
    assert influence.influence(influence.mentions(table.limit(0))).count() == 0


def test_influence_of_landed_accounts(spark, sf0001):
    rows = inputs.valid_posts(spark, sf0001).select("id", "user.screen_name", "text").collect()
    check_influence(posts.account_influence(spark, sf0001).collect(), plain_influence([tuple(r) for r in rows]))


def test_campaign_sizes(spark, sf001):
    rows = posts.copy_campaigns(spark, sf001).collect()
    by = {}
    for r in rows:
        by.setdefault(r.campaign_id, []).append(r)
    assert len({r.id for r in rows}) == len(rows)
    for first, found in by.items():
        assert min(r.id for r in found) == first and {(r.posts, r.authors) for r in found} == {
            (len(found), found[0].authors)} and len(found) > 1
