"""Article catalog and forecast jobs against their reference SQL at scale 0.01."""

import pytest

from newsframe.plans import catalog as c
from newsframe.plans import trend as t
from tests.compare import assert_same

CASES = [
    (c.normalize_pub_dates, c.PUB_DATES_SQL),
    (c.articles_as_text, c.ARTICLES_AS_TEXT_SQL),
    (c.dense_article_index, c.DENSE_ARTICLE_INDEX_SQL),
    (c.tag_month_grouping_sets, c.TAG_MONTH_GROUPING_SETS_SQL),
    (c.tag_month_rollup, c.TAG_MONTH_ROLLUP_SQL),
    (c.tag_month_cube, c.TAG_MONTH_CUBE_SQL),
    (c.tag_share_of_articles, c.TAG_SHARE_SQL),
    (c.distinct_tags, c.DISTINCT_TAGS_SQL),
    (c.articles_matching, c.ARTICLES_MATCHING_SQL),
    (c.sql_clean_text_function, c.CLEAN_HEADLINE_SQL),
    (c.read_word_lists, c.WORD_LISTS_SQL),
    (c.exact_duplicate_articles, c.EXACT_DUPLICATES_SQL),
    (c.news_csv_roundtrip, c.ROUNDTRIP_ARTICLES_SQL),
    (t.trend_scoring_typed, t.SCORING_TYPED_SQL),
    (t.clean_trend_training, t.CLEAN_TRAINING_SQL),
    (t.trend_predict_with_coefficients, t.PREDICT_DEFAULT_SQL),
    (t.trend_scoring_long, t.SCORING_LONG_SQL),
    (t.trend_series_text, t.SERIES_TEXT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, sf):
    from tests.conftest import data_dir

    d = data_dir(sf)
    assert_same(job(spark, d), sql, d)
