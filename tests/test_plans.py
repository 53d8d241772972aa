"""Plan shapes the jobs rely on for speed: pushed filters, pruned columns, and
row parsing that runs after a small feed has been spread over the cluster."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from panelkit import defaults, jobs, schemas
from panelkit.operators.quality import flag_case_rows
from panelkit.plans import monitoring, silver
from panelkit.sources import bronze, tables


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_country_filter_reaches_the_scan(spark, data_root, capsys):
    plan = _plan(jobs.country_records(spark, os.path.join(data_root, "sf0.001")), capsys)
    assert "PushedFilters: [IsNotNull(continent)]" in plan


def test_projection_prunes_the_scan(spark, data_root, capsys):
    plan = _plan(jobs.case_overview(spark, os.path.join(data_root, "sf0.001")), capsys)
    read_schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert "continent" not in read_schema and "iso_code" not in read_schema


def test_reject_filter_runs_after_the_spread(spark, data_root, capsys):
    data_dir = os.path.join(data_root, "sf0.001")
    feed = tables.case_feed(spark, data_dir, tasks=4)
    flagged = flag_case_rows(feed, tables.location_aliases(spark, data_dir), defaults.CASE_COUNT_COLUMNS)
    capsys.readouterr()
    silver.rejected_rows(flagged).explain()
    plan = capsys.readouterr().out
    # The feed is dealt to four tasks, and the dealt rows are observed.
    assert "RoundRobinPartitioning" in plan and "CollectMetrics" in plan
    # Parents print above children: no parsing may sit below the spread.
    below_spread = plan.split("CollectMetrics", 1)[1]
    assert "RLIKE" not in below_spread


def test_peak_deaths_read_each_panel_once(spark, data_root, capsys):
    plan = _plan(jobs.peak_death_outcomes(spark, os.path.join(data_root, "sf0.001")), capsys)
    # Each operator is listed once in the tree and once with its details.
    assert sum(line.startswith("Location: ") for line in plan.splitlines()) == 2


def test_more_series_give_the_wave_windows_more_tasks(spark, capsys):
    days = spark.range(600_000).selectExpr(
        "'Europe' AS continent", "concat('Place ', id % 600) AS location", "date_add(DATE'2020-01-01', cast(id / 600 AS int)) AS date",
        "1000 AS population", "id AS new_cases", "id AS new_deaths",
    )
    coverage = days.selectExpr("location", "date", "1.5D AS people_vaccinated_per_hundred")
    plan = _plan(monitoring.case_waves(days, coverage), capsys)
    dealt = [line for line in plan.splitlines() if "hashpartitioning(location#" in line and "REPARTITION_BY_NUM" in line]
    assert len(dealt) == 1 and ", 3)" in dealt[0]


@pytest.fixture()
def no_automatic_broadcast(spark):
    """Joins as they are planned for large tables."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_lists_of_files_and_loads_leave_the_rows_where_they_are(spark, data_root, scratch_dir, capsys, no_automatic_broadcast):
    feed = tables.vaccination_feed(spark, os.path.join(data_root, "sf0.001"))
    path = os.path.join(scratch_dir, "bronze")
    bronze.add_files(feed, path, "source_file")
    spark.createDataFrame([], schemas.CASE_CLEANED).write.parquet(os.path.join(scratch_dir, "silver", "rows"))
    loads = spark.createDataFrame([(1, "a.csv", 1, 0, "ok", ["2021-01"], "1")], schemas.LOADS)
    for rows in (
        bronze.with_contents_key(feed, "source_file"),
        bronze.stored_rows(spark, path, schemas.VACCINATION_FEED),
        silver.current_rows(spark, os.path.join(scratch_dir, "silver"), schemas.CASE_CLEANED, loads),
    ):
        plan = _plan(rows, capsys)
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_parsed_texts_stay_out_of_the_alias_join(spark, data_root, capsys, no_automatic_broadcast):
    data_dir = os.path.join(data_root, "sf0.001")
    flagged = flag_case_rows(tables.case_feed(spark, data_dir), tables.location_aliases(spark, data_dir), defaults.CASE_COUNT_COLUMNS)
    plan = _plan(flagged.select("location", "report_date", "reason", *defaults.CASE_COUNT_COLUMNS), capsys)
    dealt = [part.splitlines()[1] for part in plan.split("\n\n") if "Exchange\n" in part and "report_date" in part]
    assert len(dealt) == 1 and "new_cases" in dealt[0]
    assert "_t_date" not in dealt[0] and "_t_new_cases" not in dealt[0] and "_n_new_cases" not in dealt[0]


def test_rows_are_compared_by_day_without_their_month(spark, data_root, capsys):
    data_dir = os.path.join(data_root, "sf0.001")
    flagged = flag_case_rows(tables.case_feed(spark, data_dir), tables.location_aliases(spark, data_dir), defaults.CASE_COUNT_COLUMNS)
    rows = silver.case_candidates(flagged).where(silver.accepted()).withColumn("month", F.date_format("date", "yyyy-MM"))
    latest = silver.latest_by_month(rows, ["2021-01"])
    dealt = [part.splitlines()[1] for part in _plan(latest, capsys).split("\n\n") if "Exchange\n" in part and "hashpartitioning(location" in part]
    assert len(dealt) == 1 and "date#" in dealt[0] and "month" not in dealt[0]
    assert latest.where("location IS NOT NULL AND NOT month <=> date_format(date, 'yyyy-MM')").isEmpty()
    assert sorted(r["month"] for r in latest.where("location IS NULL").collect()) == ["2021-01", "quarantine"]
