"""Activity, sensor and key-lookup reports compared with plain SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from activitylake.plans import activities as a
from activitylake.plans import documents as d
from activitylake.plans import sensors as s
from activitylake.plans import usage as u
from activitylake.plans import wide as w
from activitylake.streaming import sensors as streams
from tests.conftest import assert_same_rows, tables

CASES = [
    (a.activity_merge_load, a.ACTIVITY_MERGE_LOAD_SQL, ["activity_rows", "activity_docs"]),
    (a.daily_active_users, a.DAILY_ACTIVE_USERS_SQL, ["activity_docs"]),
    (a.user_sessions, a.USER_SESSIONS_SQL, ["activity_docs"]),
    (a.top_search_terms, a.TOP_SEARCH_TERMS_SQL, ["activity_docs"]),
    (a.search_funnel, a.SEARCH_FUNNEL_SQL, ["activity_docs"]),
    (a.peak_concurrent_watches, a.PEAK_CONCURRENT_WATCHES_SQL, ["activity_docs"]),
    (a.user_retention, a.USER_RETENTION_SQL, ["activity_docs"]),
    (a.also_watched, a.ALSO_WATCHED_SQL, ["activity_docs"]),
    (a.user_habits, a.USER_HABITS_SQL, ["activity_docs"]),
    (u.usage_rank_correlations, u.USAGE_RANK_CORRELATIONS_SQL, ["usage_survey"]),
    (w.changed_rows_lookup, w.CHANGED_ROWS_LOOKUP_SQL, ["activity_rows", "cell_changes"]),
    (w.wide_row_versions, w.WIDE_ROW_VERSIONS_SQL, ["activity_rows", "cell_changes"]),
    (w.wide_types_by_day, w.WIDE_TYPES_BY_DAY_SQL, ["activity_rows", "cell_changes"]),
    (d.doc_report_upkeep, d.DOC_REPORTS_AFTER_CHANGES_SQL, ["activity_docs", "doc_changes"]),
    (s.sensor_topic_publish, s.SENSOR_TOPIC_PUBLISH_SQL, ["sensor_messages"]),
    (s.sensor_health_report, s.SENSOR_HEALTH_REPORT_SQL, ["sensor_messages"]),
    (streams.sensor_latest_stream, s.SENSOR_LATEST_SQL, ["sensor_messages"]),
    (streams.sensor_silence_alerts, s.SENSOR_SILENCE_ALERTS_SQL, ["sensor_messages"]),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,used", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql, used):
    assert_same_rows(job(spark, tables(scale)), sql, tables(scale), used)
    if job in (a.activity_merge_load, streams.sensor_latest_stream, streams.sensor_silence_alerts):  # a second run replaces or resumes
        assert_same_rows(job(spark, tables(scale)), sql, tables(scale), used)
