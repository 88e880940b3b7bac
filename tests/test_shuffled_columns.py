"""Reports that need no post text don't move it between tasks."""

import os

import pytest

from conftest import data_root
from tidings.plans import hashtags, places, posts


@pytest.mark.parametrize("job", [
    posts.top_posters, posts.language_mix_daily, posts.post_length_stats, places.country_daily_posts,
    places.top_places, places.geocode_coverage, places.unresolved_places, places.ambiguous_places,
    hashtags.top_hashtags_daily, hashtags.hashtag_cooccurrence])
def test_no_text_behind_the_first_shuffle(spark, job):
    plan = job(spark, os.path.join(data_root(), "sf0.001"))._jdf.queryExecution().optimizedPlan()
    aggregates = [line for line in plan.toString().splitlines() if "Aggregate [id#" in line]
    assert aggregates
    # The text may be read for a value of its own, but is no field of the kept copy.
    assert not any("text, text#" in line for line in aggregates)
