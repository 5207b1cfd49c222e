"""Physical plan checks: the hot queries stay on the JVM, push filters into
the scan, limit groups before shuffling and never plan a Cartesian product."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from flickwise.operators import recommend
from flickwise.plans import popularity, recommendations
from flickwise.sources.tables import read_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def _assert_jvm_only(plan: str) -> None:
    for marker in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in plan, marker


def test_preferences_scan_is_pruned_and_filtered(spark, tables):
    plan = _plan(recommend.rating_preferences(read_table(spark, tables, "movie_ratings")))
    _assert_jvm_only(plan)
    assert "PushedFilters: [IsNotNull(rating), GreaterThanOrEqual(rating,0.5), LessThanOrEqual(rating,5.0)]" in plan
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double,rated_at:timestamp>" in plan


def test_similar_items_plan(spark, tables):
    plan = _plan(recommendations.similar_items_topk(spark, tables))
    _assert_jvm_only(plan)
    assert "WindowGroupLimit" in plan


def test_similar_items_shuffle_no_pairs(spark, tables):
    plan = _plan(recommendations.similar_items_topk(spark, tables))
    assert not re.search(r"hashpartitioning\(a#\d+L?, b#", plan)


def test_recommendation_plan_ranks_without_another_shuffle(spark, tables):
    plan = _plan(recommendations.user_recommendations(spark, tables))
    _assert_jvm_only(plan)
    assert "WindowGroupLimit" in plan
    # Small neighbour lists are broadcast: preferences are read once, partitioned by
    # user once, and nothing but the lists is shuffled before the per-user ranking.
    assert "BroadcastHashJoin" in plan
    assert plan.count("ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>") == 1
    shuffles = re.findall(r"Arguments: hashpartitioning\((\w+)#.*?(REPARTITION_BY_NUM|ENSURE_REQUIREMENTS)", plan)
    assert [kind for key, kind in shuffles if key not in ("_i", "similar_movie_id")] == ["REPARTITION_BY_NUM"]


def test_counts_aggregate_partially_and_prune_columns(spark, tables):
    plan = _plan(popularity.item_rating_counts(spark, tables))
    _assert_jvm_only(plan)
    assert "partial_count" in plan
    assert "ReadSchema: struct<movie_id:bigint>" in plan


def test_genre_popularity_aggregates_before_join(spark, tables):
    plan = _plan(popularity.genre_popularity(spark, tables))
    _assert_jvm_only(plan)
    assert plan.index("partial_count") < plan.rindex("Scan parquet")
