"""Usage cleaning, profiling and ranking on hand-written rows, and the shape of key plans."""

from __future__ import annotations

import math
import random
import re

import pytest

from activitylake.operators import cleaning, profile, quantiles, ranking
from activitylake.plans import documents, usage, wide
from tests.conftest import tables

COLS = usage.SURVEY_COLUMNS


def survey(spark, rows):
    full = [tuple(r.get(c) for c in COLS) for r in rows]
    return spark.createDataFrame(full, usage.SURVEY_SCHEMA)


def row(**kw):
    base = dict(zip(COLS, ["1", "30", "Male", "Chile", "1000", "TRUE", "FALSE", "Engineer", "YouTube",
                           "100", "3", "5", "Boredom", "Phone"]))
    base.update(kw)
    return base


def test_clean_order_keeps_new_repeats_and_nulls(spark):
    rows = [
        row(), row(),                                     # exact copy: one survives
        row(user_id="2", income="1e3"), row(user_id="2", income="1000"),  # equal only after the cast
        row(user_id="3", location=None),                   # NULL: dropped
        row(user_id="4", income="abc"),                    # junk: becomes NULL after the drop, stays
        row(user_id="5", platform=""),                     # blank text is a value
        row(user_id="6", debt="yes", owns_property="true"),
    ]
    out = usage.clean_survey(survey(spark, rows)).collect()
    by_user = {}
    for r in out:
        by_user.setdefault(r["user_id"], []).append(r)
    assert sorted(by_user) == ["1", "2", "4", "5", "6"]
    assert len(by_user["1"]) == 1 and len(by_user["2"]) == 2
    assert all(r["income"] == 1000.0 for r in by_user["2"])
    assert by_user["4"][0]["income"] is None
    assert by_user["6"][0]["debt"] is None and by_user["6"][0]["owns_property"] is True
    assert by_user["1"][0]["debt"] == 1.0 and by_user["1"][0]["owns_property"] is False
    assert out[0].__fields__ == COLS


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("TikTok", 3), ("Facebook", 3), ("YouTube", 2)], "grp string, n long")
    assert [r["grp"] for r in ranking.top_k(df, "n", ["grp"], 1).collect()] == ["Facebook"]
    assert [r["grp"] for r in ranking.sort_desc(df, "n", ["grp"]).collect()] == ["Facebook", "TikTok", "YouTube"]


def test_report_set_ties_and_counts(spark):
    rows = [row(user_id=str(i), platform=p, location=loc, productivity_loss=pl)
            for i, (p, loc, pl) in enumerate([("B", "x", "2"), ("A", "x", "4"), ("B", "y", "6"), ("A", "y", "abc")])]
    out = {(r["report"], r["grp"]): r["value"] for r in usage.report_rows(usage.clean_survey(survey(spark, rows))).collect()}
    assert out[("top_platform", "A")] == 2.0 and ("top_platform", "B") not in out
    assert out[("users_by_location", "x")] == 2.0
    assert out[("productivity_loss_by_platform", "A")] == 4.0
    assert out[("productivity_loss_by_platform", "B")] == 4.0


def test_profile_small_and_empty(spark):
    df = survey(spark, [row(age="7", gender=None)])
    got = {r["column_name"]: r for r in profile.profile(df).collect()}
    assert got["age"]["numeric"] == 1 and got["age"]["stddev"] is None and got["age"]["p50"] == 7.0
    assert got["gender"]["non_null"] == 0 and got["gender"]["mean"] is None
    empty = survey(spark, []).limit(0)
    got = {r["column_name"]: r for r in profile.profile_exact(empty).collect()}
    assert len(got) == 14 and got["age"]["non_null"] == 0 and got["age"]["p25"] is None


@pytest.mark.parametrize("seed", range(4))
def test_exact_quantiles_match_brute_force(spark, seed):
    rng = random.Random(seed)
    values = {
        "wide": [rng.uniform(-1e9, 1e9) for _ in range(300)],
        "ties": [float(rng.randint(0, 5)) for _ in range(301)],
        "skewed": [1.0] * 200 + [rng.expovariate(1e-6) for _ in range(50)] + [1e300, -1e300],
        "one": [42.0],
    }
    rows = [(g, v) for g, vs in values.items() for v in vs] + [("wide", None), ("nan", float("nan"))]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.1, 0.25, 0.5, 0.75, 1.0]
    got = {(r["g"], r["p"]): r["quantile"] for r in quantiles.exact_quantiles(df, "g", "x", probs, buckets=16).collect()}
    for g, vs in values.items():
        ordered = sorted(vs)
        for p in probs:
            rank = max(1, math.ceil(round(p * len(ordered), 9)))
            assert got[(g, p)] == ordered[rank - 1], (g, p)
    assert not any(k[0] == "nan" for k in got)


def test_exact_quantiles_of_extreme_values_take_few_passes(spark, monkeypatch):
    inf = float("inf")
    values = [-inf, -1e300, -5e-324, 0.0, 5e-324, 1e-300, 1.0, 1.0 + 2**-52, 1.0 + 2**-51, 3.0, 1e15, 1e300, 1.5e308, inf, inf]
    df = spark.createDataFrame([("g", v) for v in values], "g string, x double")
    passes, histogram = [], quantiles.histogram
    monkeypatch.setattr(quantiles, "histogram", lambda *a: passes.append(1) or histogram(*a))
    probs = [(k + 0.5) / len(values) for k in range(len(values))]
    got = [r["quantile"] for r in quantiles.exact_quantiles(df, "g", "x", probs).orderBy("p").collect()]
    assert got == values and len(passes) <= 8


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan_and_columns_are_pruned(spark):
    plan = plan_text(documents.user_history(spark, tables("sf0.001")))
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,U0000001)]" in plan
    plan = plan_text(documents.reactions_by_kind(spark, tables("sf0.001")))
    assert "ReadSchema: struct<type:string,details:struct<reaction_type:string>>" in plan


def test_first_rows_is_a_bounded_top_k(spark):
    plan = plan_text(wide.first_activities(spark, tables("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_report_set_aggregates_in_one_shuffle(spark):
    cleaned = usage.clean_survey(usage.read_survey(spark, tables("sf0.001")))
    plan = usage.grouped_reports(cleaned)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [report") == 1


@pytest.mark.parametrize("job", [
    usage.usage_retype, usage.usage_profile, documents.doc_reports_after_changes,
    wide.search_terms_after_changes, documents.doc_change_rejects,
])
def test_no_python_in_plans(spark, job):
    plan = plan_text(job(spark, tables("sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_cleaning_helpers_keep_column_order(spark):
    df = spark.createDataFrame([("x", "TRUE", "1")], "a string, `b c` string, d string")
    out = cleaning.retype(df, flags=["b c"], numbers=["d"])
    assert out.columns == ["a", "b c", "d"] and out.first()["b c"] is True


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_preview_rows_come_from_the_cleaned_table(spark, scale):
    raw = usage.read_survey(spark, tables(scale))
    preview = usage.usage_preview(spark, tables(scale)).collect()
    cleaned = usage.clean_survey(raw).collect()
    assert len(preview) == min(20, len(cleaned))
    for r in set(preview):
        assert preview.count(r) <= cleaned.count(r)


def test_preview_skips_repeated_rows(spark):
    rows = [row()] * 300 + [row(user_id=str(i)) for i in range(2, 30)] + [row(user_id="x", age=None)]
    preview = cleaning.preview_clean_rows(survey(spark, rows), 20).collect()
    assert len(preview) == 20 and len(set(preview)) == 20
    few = cleaning.preview_clean_rows(survey(spark, [row(), row(), row(user_id="2", age=None)]), 20).collect()
    assert len(few) == 1


def test_change_scans_window_over_key_buckets(spark):
    plan = plan_text(documents.doc_change_rejects(spark, tables("sf0.001")))
    windows = [line for line in plan.splitlines() if "windowspecdefinition(doc_id" in line]
    assert len(windows) == 2 and all("_bucket" in line for line in windows)
    # The window over records is keyed by (key, bucket) and ordered by seq;
    # the other one orders the small per-bucket summaries of a key.
    assert any(re.search(r"windowspecdefinition\(doc_id#\d+L?, _bucket#\d+L?, seq#", line) for line in windows)


def test_keys_sort_by_bytes_and_cells_compare_as_numbers(spark):
    from activitylake.operators import wide as w

    cells = {f: {q: "x" for q in qs} for f, qs in w.FAMILIES.items()}
    durations = {"A2": "1000", "A10": "300", "a1": " +301", "B1": "nan", "Ä1": "12.5"}
    rows = []
    for key, d in durations.items():
        activity = dict(cells["activity"], duration_seconds=d)
        rows.append((key, tuple(activity[q] for q in w.ACTIVITY_CELLS), tuple(cells["details"].values())))
    schema = "row_key string, activity struct<{}>, details struct<{}>".format(
        ", ".join(f"{q}: string" for q in w.ACTIVITY_CELLS), ", ".join(f"{q}: string" for q in w.DETAILS_CELLS))
    table = spark.createDataFrame(rows, schema)
    assert [r["row_key"] for r in w.first_rows(table, 4).collect()] == ["A10", "A2", "B1", "a1"]
    long = table.where(w.cell_whole_number_above("activity", "duration_seconds", 300))
    assert sorted(r["row_key"] for r in long.collect()) == ["A2", "a1"]


def test_ranked_reports_come_largest_first(spark):
    rows = [row(user_id=str(i), platform=p, total_time_spent=t)
            for i, (p, t) in enumerate([("B", "10"), ("A", "30"), ("B", "20"), ("C", "5"), ("C", "25")])]
    cleaned = usage.clean_survey(survey(spark, rows))
    counts = ranking.sort_desc(ranking.count_by(cleaned, ["platform"], "user_id", "user_count"), "user_count", ["platform"])
    assert [(r["platform"], r["user_count"]) for r in counts.collect()] == [("B", 2), ("C", 2), ("A", 1)]
    means = ranking.sort_desc(ranking.mean_by(cleaned, ["platform"], "total_time_spent", "avg"), "avg", ["platform"])
    assert [r["platform"] for r in means.collect()] == ["A", "B", "C"]


def test_key_lookups_on_saved_collections_reach_the_scan(spark):
    saved = documents.doc_bulk_load(spark, tables("sf0.001"))
    first = saved.orderBy("_id").first()["_id"]
    plan = plan_text(saved.where(saved["_id"] == first))
    assert f"EqualTo(_id,{first})" in plan
    ids = [r["_id"] for r in saved.select("_id").collect()]
    assert len(ids) == len(set(ids))


def test_key_history_windows_over_key_buckets(spark):
    plan = plan_text(wide.wide_key_history(spark, tables("sf0.001")))
    windows = [line for line in plan.splitlines() if "windowspecdefinition(row_key" in line]
    assert windows and all("_bucket" in line for line in windows)
    assert any(re.search(r"windowspecdefinition\(row_key#\d+, _bucket#\d+L?, seq#", line) for line in windows)


def test_report_set_saves_each_report_in_its_own_folder(spark):
    saved = usage.usage_report_set(spark, tables("sf0.001"))
    folders = {re.search(r"/report=([^/]+)/", f).group(1) for f in saved.inputFiles()}
    assert folders == {
        "users_by_platform", "users_by_location", "top_platform",
        "productivity_loss_by_platform", "time_spent_by_platform",
    }
    top = saved.where("report = 'top_platform'").collect()
    assert len(top) == 1


def test_wide_load_reports_the_ids_it_sets_aside(spark):
    from activitylake.sources import files

    loaded = wide.wide_bulk_load(spark, tables("sf0.001"))
    set_aside = files.current_table(spark, "activity_wide_set_aside")
    conflicts = wide.activity_key_conflicts(spark, tables("sf0.001"))
    assert sorted(tuple(r) for r in set_aside.collect()) == sorted(
        (r["activity_id"], r["rows"]) for r in conflicts.collect()
    )
    assert loaded.join(set_aside, loaded["row_key"] == set_aside["activity_id"]).count() == 0


def test_document_build_saves_its_rejects(spark):
    from activitylake.sources import files

    documents.doc_activity_build(spark, tables("sf0.001"))
    saved = files.current_table(spark, "doc_change_rejects").collect()
    expected = documents.doc_change_rejects(spark, tables("sf0.001")).collect()
    assert sorted(tuple(r) for r in saved) == sorted(tuple(r) for r in expected) and saved


def test_a_large_survey_file_is_read_by_several_tasks(spark, tmp_path):
    line = ",".join(["1"] * len(COLS)) + "\n"
    (tmp_path / "survey.csv").write_text(",".join(COLS) + "\n" + line * 400_000)
    raw = usage.read_survey_csv(spark, str(tmp_path / "survey.csv"))
    assert raw.rdd.getNumPartitions() > 1 and raw.count() == 400_000
