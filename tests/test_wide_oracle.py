"""Wide-column jobs compared with plain SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from activitylake.plans import wide as w
from tests.conftest import assert_same_rows, tables

ROWS = ["activity_rows"]
BOTH = ["activity_rows", "cell_changes"]

CASES = [
    (w.wide_bulk_load, w.WIDE_BULK_LOAD_SQL, ROWS),
    (w.first_activities, w.FIRST_ACTIVITIES_SQL, ROWS),
    (w.search_terms, w.SEARCH_TERMS_SQL, ROWS),
    (w.platform_users, w.PLATFORM_USERS_SQL, ROWS),
    (w.long_activities, w.LONG_ACTIVITIES_SQL, ROWS),
    (w.activity_key_conflicts, w.ACTIVITY_KEY_CONFLICTS_SQL, ROWS),
    (w.changed_key_lookup, w.CHANGED_KEY_LOOKUP_SQL, BOTH),
    (w.wide_delete_rows, w.WIDE_DELETE_ROWS_SQL, BOTH),
    (w.wide_upsert_cells, w.WIDE_UPSERT_CELLS_SQL, BOTH),
    (w.wide_activity_build, w.WIDE_ACTIVITY_BUILD_SQL, BOTH),
    (w.search_terms_after_changes, w.SEARCH_TERMS_AFTER_CHANGES_SQL, BOTH),
    (w.long_activities_after_changes, w.LONG_ACTIVITIES_AFTER_CHANGES_SQL, BOTH),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("job,sql,used", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql, used):
    assert_same_rows(job(spark, tables(scale)), sql, tables(scale), used)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_key_history_matches_sql(spark, scale):
    assert_same_rows(w.wide_key_history(spark, tables(scale)), w.WIDE_KEY_HISTORY_SQL, tables(scale), BOTH)
