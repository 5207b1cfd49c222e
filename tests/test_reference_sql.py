"""Every query with reference SQL returns the same rows as that SQL run by DuckDB.

The SQL restates each query's definition independently (window ranking,
self-joins, explicit arithmetic), so agreement checks the Spark plans rather
than repeating them. Runs on the sf0.01 tables and on the small table set
with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from frame_checks import assert_frames_match, duck_for
from flickwise.plans import catalog, discovery, evaluation, feeds, imports, popularity, recommendations, streams

CASES = [
    (imports.ratings_dat_clean, imports.RATINGS_DAT_CLEAN_SQL),
    (imports.weblog_parse, imports.WEBLOG_PARSE_SQL),
    (imports.weblog_field_count_job, imports.WEBLOG_FIELD_COUNT_SQL),
    (imports.filter_contains, imports.FILTER_CONTAINS_SQL),
    (imports.substring_line_counts, imports.SUBSTRING_LINE_COUNTS_SQL),
    (imports.tokenize_lines, imports.TOKENIZE_LINES_SQL),
    (imports.recommendations_import, imports.RECOMMENDATIONS_IMPORT_SQL),
    (imports.similarity_import, imports.SIMILARITY_IMPORT_SQL),
    (imports.similarity_import_symmetric, imports.SIMILARITY_IMPORT_SYMMETRIC_SQL),
    (imports.explode_similar_bags, imports.EXPLODE_SIMILAR_BAGS_SQL),
    (imports.item_details, imports.ITEM_DETAILS_SQL),
    (imports.flatten_row_exports, imports.FLATTEN_ROW_EXPORTS_SQL),
    (imports.row_export_user_lists, imports.ROW_EXPORT_USER_LISTS_SQL),
    (imports.weblog_title_funnel, imports.WEBLOG_TITLE_FUNNEL_SQL),
    (imports.exports_publish, imports.EXPORTS_PUBLISH_SQL),
    (evaluation.recommender_evaluation, evaluation.RECOMMENDER_EVALUATION_SQL),
    (evaluation.recommender_agreement, evaluation.RECOMMENDER_AGREEMENT_SQL),
    (recommendations.recommendation_reasons, recommendations.RECOMMENDATION_REASONS_SQL),
    (recommendations.home_recommendations, recommendations.HOME_RECOMMENDATIONS_SQL),
    (streams.live_recommendations, streams.LIVE_RECOMMENDATIONS_SQL),
    (discovery.visitor_recommendations, discovery.VISITOR_RECOMMENDATIONS_SQL),
    (discovery.new_movie_recommendations, discovery.NEW_MOVIE_RECOMMENDATIONS_SQL),
    (discovery.search_demand, discovery.SEARCH_DEMAND_SQL),
    (discovery.recommendation_uptake, discovery.RECOMMENDATION_UPTAKE_SQL),
    (discovery.ratings_consolidate, discovery.RATINGS_CONSOLIDATE_SQL),
    (popularity.item_rating_counts, popularity.ITEM_RATING_COUNTS_SQL),
    (popularity.distinct_item_count, popularity.DISTINCT_ITEM_COUNT_SQL),
    (popularity.top_items, popularity.TOP_ITEMS_SQL),
    (popularity.top_items_with_titles, popularity.TOP_ITEMS_WITH_TITLES_SQL),
    (popularity.genre_popularity, popularity.GENRE_POPULARITY_SQL),
    (popularity.count_or_zero, popularity.COUNT_OR_ZERO_SQL),
    (popularity.counter_accumulate, popularity.COUNTER_ACCUMULATE_SQL),
    (popularity.batch_plus_realtime, popularity.BATCH_PLUS_REALTIME_SQL),
    (popularity.counts_text_export, popularity.COUNTS_TEXT_EXPORT_SQL),
    (popularity.ratings_quality_job, popularity.RATINGS_QUALITY_REPORT_SQL),
    (popularity.popularity_by_source, popularity.POPULARITY_BY_SOURCE_SQL),
    (popularity.item_average_rating, popularity.ITEM_AVERAGE_RATING_SQL),
    (popularity.user_activity_profile, popularity.USER_ACTIVITY_PROFILE_SQL),
    (popularity.trending_items, popularity.TRENDING_ITEMS_SQL),
    (popularity.rating_distribution, popularity.RATING_DISTRIBUTION_SQL),
    (recommendations.recommendation_coverage, recommendations.RECOMMENDATION_COVERAGE_SQL),
    (recommendations.rating_preferences, recommendations.PREFERENCES_SQL),
    (recommendations.item_cooccurrence, recommendations.ITEM_COOCCURRENCE_SQL),
    (recommendations.item_llr_similarity, recommendations.ITEM_LLR_SIMILARITY_SQL),
    (recommendations.similar_items_topk, recommendations.SIMILAR_ITEMS_TOPK_SQL),
    (recommendations.jaccard_similar_items, recommendations.JACCARD_SIMILAR_ITEMS_SQL),
    (recommendations.cooccurrence_similar_items, recommendations.COOCCURRENCE_SIMILAR_ITEMS_SQL),
    (recommendations.candidate_scores, recommendations.CANDIDATE_SCORES_SQL),
    (recommendations.user_recommendations, recommendations.USER_RECOMMENDATIONS_SQL),
    (recommendations.similar_items_enriched, recommendations.SIMILAR_ITEMS_ENRICHED_SQL),
    (recommendations.user_recommendations_enriched, recommendations.USER_RECOMMENDATIONS_ENRICHED_SQL),
    (recommendations.key_lookup, recommendations.KEY_LOOKUP_SQL),
    (recommendations.similarity_export, recommendations.SIMILARITY_EXPORT_SQL),
    (recommendations.recommendations_export, recommendations.RECOMMENDATIONS_EXPORT_SQL),
    (recommendations.similar_items_job, recommendations.SIMILAR_ITEMS_JOB_SQL),
    (recommendations.user_recommendations_job, recommendations.USER_RECOMMENDATIONS_JOB_SQL),
    (catalog.catalog_load, catalog.CATALOG_LOAD_SQL),
    (catalog.catalog_upsert, catalog.CATALOG_UPSERT_SQL),
    (catalog.cell_upsert, catalog.CELL_UPSERT_SQL),
    (catalog.cell_lookup, catalog.CELL_LOOKUP_SQL),
    (streams.stream_parse_events, streams.PARSED_EVENTS_SQL),
    (streams.stream_running_counts, streams.STREAM_RUNNING_COUNTS_SQL),
    (streams.streaming_popularity, streams.STREAMING_POPULARITY_SQL),
    (streams.top_items_realtime, streams.TOP_ITEMS_REALTIME_SQL),
    (streams.stream_archive, streams.STREAM_ARCHIVE_SQL),
    (streams.stream_windowed_counts, streams.STREAM_WINDOWED_COUNTS_SQL),
    (streams.stream_topic_filter, streams.STREAM_TOPIC_FILTER_SQL),
    (streams.stream_word_count, streams.STREAM_WORD_COUNT_SQL),
    (feeds.late_rating_events, feeds.LATE_RATING_EVENTS_SQL),
]

TABLE_SETS = ["sf0.01", "odd"]


def _tables_dir(data_root: str, name: str) -> str:
    direct = os.path.join(data_root, name)
    if os.path.isdir(direct):
        return direct
    sibling = os.path.join(os.path.dirname(data_root.rstrip("/")), name)
    if os.path.isdir(sibling):
        return sibling
    pytest.skip(f"no table set {name}")


@pytest.mark.parametrize("table_set", TABLE_SETS)
@pytest.mark.parametrize("query,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_query_matches_reference_sql(spark, data_root, table_set, query, sql):
    tables_dir = _tables_dir(data_root, table_set)
    actual = query(spark, tables_dir).toPandas()
    expected = duck_for(tables_dir).sql(sql).df()
    assert_frames_match(actual, expected)
