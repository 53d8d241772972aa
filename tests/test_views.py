"""Published views read back by name give the rows of the queries they publish."""

from __future__ import annotations

import os

from panelkit import jobs
from panelkit.plans import views


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_publish_views_creates_every_view_with_its_rows(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    counts = {r["view_name"]: r["rows"] for r in jobs.publish_views(spark, data_dir).collect()}
    expected = {
        views.VACCINATION_STATUS_VIEW: jobs.view_vaccination_status,
        views.DOSES_VS_CASE_TREND_VIEW: jobs.view_doses_vs_case_trend,
        views.HALF_DOSED_MORTALITY_VIEW: jobs.view_half_dosed_mortality,
        views.PEAK_DEATH_OUTCOMES_VIEW: jobs.view_peak_death_outcomes,
    }
    assert set(counts) == set(expected)
    for name, job in expected.items():
        published = spark.table(name)
        want = job(spark, data_dir)
        assert published.columns == want.columns
        assert _rows(published) == _rows(want)
        assert counts[name] == len(_rows(want))
        assert spark.newSession().table(f"panels.view_{name}").count() == counts[name]


def test_stored_panel_views_equal_the_analyses_and_the_scorecard_reads_them(spark, data_root):
    for folder in ("sf0.001", "odd"):
        data_dir = os.path.join(data_root, folder)
        scorecard = {r["country"]: r for r in jobs.cohort_scorecard(spark, data_dir).collect()}
        later = spark.newSession()
        for name in ("view_vaccination_status", "view_doses_vs_case_trend", "view_half_dosed_mortality", "view_peak_death_outcomes"):
            want = getattr(jobs, name)(spark, data_dir)
            stored = later.table(f"panels.{name}")
            assert stored.columns == want.columns
            assert _rows(stored) == _rows(want)
        milestones = {r["location"]: r["date_50pct"] for r in jobs.coverage_milestones(spark, data_dir).collect()}
        assert milestones == {country: r["date_50pct_people"] for country, r in scorecard.items()}
        peaks = {r["country"]: r["peak_death_count"] for r in jobs.peak_death_outcomes(spark, data_dir).collect()}
        assert peaks == {country: r["peak_death_count"] for country, r in scorecard.items()}


def test_stored_panel_views_of_empty_panels(spark, data_root, scratch_dir):
    for name in ("death_panel", "vaccination_panel"):
        table = spark.read.parquet(os.path.join(data_root, "odd", f"{name}.parquet"))
        table.where("date is null" if name == "death_panel" else "true").write.parquet(f"{scratch_dir}/{name}.parquet")
    assert jobs.cohort_scorecard(spark, scratch_dir).count() == 0
    assert spark.table("panels.view_peak_death_outcomes").count() == 0
