"""Behaviour-log jobs against their reference SQL at scale 0.01."""

import pytest

from newsframe.plans import behaviour as b
from tests.compare import assert_same

CASES = [
    (b.parse_impressions, b.PARSED_ITEMS_SQL),
    (b.impressions_with_click_count, b.ITEM_AND_CLICK_COUNTS_SQL),
    (b.daily_clicks, b.DAILY_CLICKS_SQL),
    (b.article_click_rank_by_day, b.CLICK_RANK_BY_DAY_SQL),
    (b.top_clicked_articles, b.TOP_CLICKED_SQL),
    (b.user_impression_sequence, b.IMPRESSION_SEQUENCE_SQL),
    (b.daytime_impressions, b.DAYTIME_IMPRESSIONS_SQL),
    (b.history_columns, b.HISTORY_COLUMNS_SQL),
    (b.user_sessions, b.USER_SESSIONS_SQL),
    (b.link_contributions, b.LINK_CONTRIBUTIONS_SQL),
    (b.article_partition_profile, b.ARTICLE_PARTITION_PROFILE_SQL),
    (b.compact_impressions, b.COMPACT_IMPRESSIONS_SQL),
    (b.article_counts_append, b.ARTICLE_COUNTS_APPEND_SQL),
    (b.article_counts_upsert, b.ARTICLE_COUNTS_UPSERT_SQL),
    (b.trend_series_from_impressions, b.TREND_SERIES_FROM_IMPRESSIONS_SQL),
    (b.article_transition_rank, b.TRANSITION_RANK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)
