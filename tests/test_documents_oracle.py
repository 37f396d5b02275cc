"""Document jobs compared with plain SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from activitylake.plans import documents as d
from tests.conftest import assert_same_rows, tables

CASES = [
    (d.user_history, d.USER_HISTORY_SQL, ["activity_docs"]),
    (d.like_reactions, d.LIKE_REACTIONS_SQL, ["activity_docs"]),
    (d.long_watches, d.LONG_WATCHES_SQL, ["activity_docs"]),
    (d.activities_on_platforms, d.ACTIVITIES_ON_PLATFORMS_SQL, ["activity_docs"]),
    (d.content_search, d.CONTENT_SEARCH_SQL, ["activity_docs"]),
    (d.activities_by_type, d.ACTIVITIES_BY_TYPE_SQL, ["activity_docs"]),
    (d.avg_watch_duration, d.AVG_WATCH_DURATION_SQL, ["activity_docs"]),
    (d.reactions_by_kind, d.REACTIONS_BY_KIND_SQL, ["activity_docs"]),
    (d.searches_by_user, d.SEARCHES_BY_USER_SQL, ["activity_docs"]),
    (d.doc_insert_unique, d.DOC_INSERT_UNIQUE_SQL, ["activity_docs", "doc_changes"]),
    (d.doc_update_nested, d.DOC_UPDATE_NESTED_SQL, ["activity_docs", "doc_changes"]),
    (d.doc_delete_by_key, d.DOC_DELETE_BY_KEY_SQL, ["activity_docs", "doc_changes"]),
    (d.doc_change_rejects, d.DOC_CHANGE_REJECTS_SQL, ["activity_docs", "doc_changes"]),
    (d.doc_activity_build, d.DOC_ACTIVITY_BUILD_SQL, ["activity_docs", "doc_changes"]),
    (d.doc_reports_after_changes, d.DOC_REPORTS_AFTER_CHANGES_SQL, ["activity_docs", "doc_changes"]),
    (d.doc_bulk_load, d.DOC_BULK_LOAD_SQL, ["activity_docs"]),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("job,sql,used", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql, used):
    assert_same_rows(job(spark, tables(scale)), sql, tables(scale), used)
