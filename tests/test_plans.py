"""Physical plans: no Python evaluation, no Cartesian products, filters reach the scan."""

from __future__ import annotations

import pytest

from quarry.operators import hashtags, similarity
from quarry.plans import  weather
from quarry.sources.tables import read_table

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_similarity_table_plan(spark, sf01):
    text = plan_text(similarity.similarity_table(read_table(spark, sf01, "movie_ratings")))
    for node in BANNED:
        assert node not in text
    assert "SortMergeJoin" in text or "ShuffledHashJoin" in text or "BroadcastHashJoin" in text


def test_element_filter_and_columns_reach_the_scan(spark, sf01):
    from quarry.operators import weather as weather_ops

    text = plan_text(weather_ops.min_temperature(weather.observations(spark, sf01)))
    assert "EqualTo(element,TMIN)" in text
    assert "ReadSchema: struct<station_id:string,element:string,value:double>" in text


def test_sliding_counts_plan_has_no_python(spark, sf01):
    text = plan_text(hashtags.sliding_counts(hashtags.extract_tags(read_table(spark, sf01, "posts"))))
    assert "Python" not in text
