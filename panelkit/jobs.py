"""One function per named query, bound to a data folder.

Each job takes ``(spark, data_dir)`` and optional parameters, reads the
tables of ``data_dir`` with their explicit schemas and returns the lazy
result DataFrame of the matching plan.  Jobs that write tables (bronze,
silver, rejects, audit, checkpoints) write them under a fresh run folder in
the session's shared storage folder unless a folder is given.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import defaults, schemas
from panelkit.operators import quality
from panelkit.plans import analyses, daily, dashboard, diagnostics, monitoring, silver, stored_views, views
from panelkit.session import new_run_folder
from panelkit.sources import bronze, landed, tables
from panelkit.streaming import ingest


def country_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All country rows of the case panel, every column."""
    return analyses.country_records(tables.death_panel(spark, data_dir))


def case_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core case measures of every row, areas included."""
    return analyses.case_overview(tables.death_panel(spark, data_dir))


def case_fatality_series(
    spark: SparkSession, data_dir: str, entity: str = defaults.FOCUS_ENTITY
) -> DataFrame:
    """Daily cumulative deaths as a share of cumulative cases for one location."""
    return analyses.case_fatality_series(tables.death_panel(spark, data_dir), entity)


def infection_rate_series(
    spark: SparkSession, data_dir: str, entity: str = defaults.FOCUS_ENTITY
) -> DataFrame:
    """Daily cumulative cases as a share of population for one location."""
    return analyses.infection_rate_series(tables.death_panel(spark, data_dir), entity)


def peak_infection_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest cumulative cases per location and population, with the population share."""
    return analyses.peak_infection_ranking(tables.death_panel(spark, data_dir))


def cohort_infection_ranking(
    spark: SparkSession, data_dir: str, cohort: Iterable[str] = defaults.G7_COHORT
) -> DataFrame:
    """Peak infection ranking of a cohort."""
    return analyses.cohort_infection_ranking(tables.death_panel(spark, data_dir), cohort)


def area_death_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest cumulative deaths of each aggregate area."""
    return analyses.area_death_ranking(tables.death_panel(spark, data_dir))


def global_daily_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country cases and deaths summed per day, deaths as a share of cases."""
    return analyses.global_daily_fatality(tables.death_panel(spark, data_dir))


def incidence_per_100k(
    spark: SparkSession, data_dir: str, cohort: Iterable[str] = defaults.G7_COHORT
) -> DataFrame:
    """Seven-row mean of cases and deaths per 100,000 people for a cohort."""
    return analyses.incidence_per_100k(tables.death_panel(spark, data_dir), cohort)


def top_coverage(spark: SparkSession, data_dir: str, k: int = defaults.TOP_K) -> DataFrame:
    """The k locations with the highest peak first-dose coverage."""
    return analyses.top_coverage(tables.vaccination_panel(spark, data_dir), k)


def _panels(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.death_panel(spark, data_dir), tables.vaccination_panel(spark, data_dir)


def cumulative_doses(
    spark: SparkSession, data_dir: str, entity: str = defaults.FOCUS_ENTITY
) -> DataFrame:
    """Running doses of one country over its joined rows."""
    return analyses.cumulative_doses(*_panels(spark, data_dir), entity)


def doses_vs_case_trend(
    spark: SparkSession, data_dir: str, entity: str = defaults.FOCUS_ENTITY
) -> DataFrame:
    """Doses per 100 people beside the seven-row case sum over seven."""
    return analyses.doses_vs_case_trend(*_panels(spark, data_dir), entity)


def half_dosed_mortality(
    spark: SparkSession,
    data_dir: str,
    cohort: Iterable[str] = defaults.G7_COHORT,
    fraction: str = defaults.HALF_FRACTION,
) -> DataFrame:
    """First day each cohort country's doses reach half its population, deaths to date."""
    return analyses.half_dosed_mortality(*_panels(spark, data_dir), cohort, fraction)


def peak_death_outcomes(
    spark: SparkSession, data_dir: str, cohort: Iterable[str] = defaults.G7_COHORT
) -> DataFrame:
    """Each cohort country's deadliest joined day with coverage and outcome shares."""
    return analyses.peak_death_outcomes(*_panels(spark, data_dir), cohort)


def coverage_milestones(
    spark: SparkSession, data_dir: str, cohort: Iterable[str] = defaults.G7_COHORT
) -> DataFrame:
    """First days people vaccinated reach 25, 50 and 75 % of population."""
    return analyses.coverage_milestones(*_panels(spark, data_dir), cohort)


# Published views -----------------------------------------------------------------


def view_vaccination_status(
    spark: SparkSession, data_dir: str, cohort: Iterable[str] = defaults.G7_COHORT
) -> DataFrame:
    """Publish and read the cohort's daily coverage and running doses view."""
    return views.view_vaccination_status(*_panels(spark, data_dir), cohort)


def view_doses_vs_case_trend(
    spark: SparkSession, data_dir: str, entity: str = defaults.FOCUS_ENTITY
) -> DataFrame:
    """Publish and read the focus country's dose and case trend view."""
    return views.view_doses_vs_case_trend(*_panels(spark, data_dir), entity)


def view_half_dosed_mortality(
    spark: SparkSession, data_dir: str, cohort: Iterable[str] = defaults.G7_COHORT
) -> DataFrame:
    """Publish and read the half-dosed mortality view."""
    return views.view_half_dosed_mortality(*_panels(spark, data_dir), cohort)


def view_peak_death_outcomes(
    spark: SparkSession, data_dir: str, cohort: Iterable[str] = defaults.G7_COHORT
) -> DataFrame:
    """Publish and read the peak death outcomes view."""
    return views.view_peak_death_outcomes(*_panels(spark, data_dir), cohort)


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the four views, here and for later sessions (database ``panels``); one row per view with its row count."""
    stored_views.publish_panel_views(spark, data_dir)
    return views.publish_views(*_panels(spark, data_dir))


# Dashboard datasets --------------------------------------------------------------


def geo_drilldown(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Cases, deaths and rates per 100,000 by country, continent and world."""
    return dashboard.geo_drilldown(tables.death_panel(spark, data_dir), start, end)


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row average cases and deaths and coverage for every country day."""
    return dashboard.trend_series(*_panels(spark, data_dir))


def slice_metrics(
    spark: SparkSession,
    data_dir: str,
    start=None,
    end=None,
    regions: Iterable[str] | None = None,
    metrics: Iterable[str] = defaults.SLICE_METRICS,
) -> DataFrame:
    """Long table of chosen metrics for a date range and chosen continents."""
    return dashboard.slice_metrics(tables.death_panel(spark, data_dir), start, end, regions, metrics)


# Diagnostics ---------------------------------------------------------------------


def fatality_by_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per case of each continent's countries, by the share vaccinated at the time."""
    return analyses.fatality_by_coverage(tables.death_panel(spark, data_dir), tables.vaccination_panel(spark, data_dir))


def regional_vaccination_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """People vaccinated in each continent and the world by day, each country's last value counting."""
    return monitoring.regional_vaccination_progress(*_panels(spark, data_dir))


def reconcile_area_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published totals of the world and the continents beside the sum of their countries, by day."""
    return monitoring.reconcile_area_totals(tables.death_panel(spark, data_dir))


def case_waves(spark: SparkSession, data_dir: str, per_100k: int = 70, gap_days: int = 14) -> DataFrame:
    """Every country's waves of infection: length, peak, deaths per case and coverage at the peak."""
    return monitoring.case_waves(*_panels(spark, data_dir), per_100k, gap_days)


def nowcast_cases(spark: SparkSession, data_dir: str, horizon: int = 28) -> DataFrame:
    """Expected final daily cases of the latest days, whose reports are still incomplete."""
    return monitoring.nowcast_cases(tables.case_feed(spark, data_dir), tables.location_aliases(spark, data_dir), horizon)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing report days in each location's case series."""
    return diagnostics.reporting_gaps(tables.death_panel(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location-days present more than once, and whether the copies differ."""
    return diagnostics.duplicate_key_report(tables.death_panel(spark, data_dir))


def population_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations whose population changes, with each value's date span."""
    return diagnostics.population_changes(tables.death_panel(spark, data_dir))


def negative_flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with negative daily cases or deaths."""
    return diagnostics.negative_flow_report(tables.death_panel(spark, data_dir))


def feed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location-days delivered in several batches, first and last cases."""
    return diagnostics.feed_revisions(
        tables.case_feed(spark, data_dir), tables.location_aliases(spark, data_dir)
    )


def arrival_lag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per source and delivery delay in days."""
    return diagnostics.arrival_lag_summary(tables.case_feed(spark, data_dir))


# Cleansing stages ----------------------------------------------------------------

_DELIVERY = ["source_file", "line_no", "batch_id"]


def standardize_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case feed rows with canonical location, code, cleaned continent and a match flag."""
    rows = quality.standardize_locations(
        tables.case_feed(spark, data_dir), tables.location_aliases(spark, data_dir)
    )
    return rows.select(*_DELIVERY, "raw_location", "location", "iso_code", "continent", "matched")


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case feed rows with their report-date text parsed under the accepted layouts."""
    rows = quality.normalize_dates(tables.case_feed(spark, data_dir))
    return rows.select(*_DELIVERY, "raw_date", "report_date", "date_ok")


def coerce_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case feed counts as 64-bit integers with the number of bad columns per row."""
    counts = list(defaults.CASE_COUNT_COLUMNS)
    rows = quality.coerce_numerics(tables.case_feed(spark, data_dir), counts)
    return rows.select(*_DELIVERY, *counts, F.col("bad_columns").cast("int"))


def _lake(spark: SparkSession, job: str, lake_dir: str | None) -> silver.Lake:
    return silver.Lake(lake_dir or new_run_folder(spark, job))


def quarantine_case_rejects(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Write the case feed rows that cannot be loaded, with the first failing rule, and read them back."""
    lake = _lake(spark, "quarantine_case_rejects", lake_dir)
    feed = tables.case_feed(spark, data_dir)
    flagged = quality.flag_case_rows(
        feed, tables.location_aliases(spark, data_dir), defaults.CASE_COUNT_COLUMNS
    )
    rejects = silver.rejected_rows(flagged)
    rejects.write.mode("overwrite").parquet(lake.case_rejects)
    return spark.read.schema(rejects.schema).parquet(lake.case_rejects)


def quarantine_vaccination_rejects(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the vaccination feed rows that cannot be loaded, with the first failing rule.

    The rules are the case rules plus the coverage text, which must be a
    decimal number or blank.
    """
    lake = _lake(spark, "quarantine_vaccination_rejects", lake_dir)
    feed = tables.vaccination_feed(spark, data_dir)
    flagged = quality.flag_vaccination_rows(
        feed, tables.location_aliases(spark, data_dir), defaults.VACCINATION_COUNT_COLUMNS
    )
    rejects = silver.rejected_rows(flagged)
    rejects.write.mode("overwrite").parquet(lake.vaccination_rejects)
    return spark.read.schema(rejects.schema).parquet(lake.vaccination_rejects)


def deduplicate_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One accepted case row per location and report day, the most recently delivered."""
    latest = silver.latest_case_rows(
        tables.case_feed(spark, data_dir), tables.location_aliases(spark, data_dir)
    )
    return latest.select(
        "location", F.col("date").alias("report_date"), "batch_id", "line_no",
        *defaults.CASE_COUNT_COLUMNS,
    )


def build_case_silver(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Load every delivered case row into silver, with quarantine and audit, and publish it as ``case_silver``."""
    lake = _lake(spark, "build_case_silver", lake_dir)
    silver.load_case_batches(
        spark, tables.case_feed(spark, data_dir), tables.location_aliases(spark, data_dir), lake
    )
    cases = silver.case_silver(spark, lake)
    views.publish_view(cases, "case_silver")
    return cases


def build_case_history(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Write every delivered version of each location's day, to read the cases as they stood after any batch."""
    lake = _lake(spark, "build_case_history", lake_dir)
    history = silver.case_history(tables.case_feed(spark, data_dir), tables.location_aliases(spark, data_dir))
    by_month = history.withColumn("month", F.date_format("report_date", "yyyy-MM")).hint("rebalance", "month")
    by_month.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(lake.case_history)
    return spark.read.schema(by_month.schema).parquet(lake.case_history).drop("month")


def build_vaccination_silver(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Load every delivered vaccination row into silver, with quarantine and audit."""
    lake = _lake(spark, "build_vaccination_silver", lake_dir)
    silver.load_vaccination_batches(
        spark, tables.vaccination_feed(spark, data_dir), tables.location_aliases(spark, data_dir), lake
    )
    return silver.vaccination_silver(spark, lake)


def audit_loads(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Run the case load and return its audit table: per batch rows read, rejected and kept."""
    lake = _lake(spark, "audit_loads", lake_dir)
    silver.load_case_batches(
        spark, tables.case_feed(spark, data_dir), tables.location_aliases(spark, data_dir), lake
    )
    return silver.audit_table(spark, lake.case_silver)


def audit_vaccination_loads(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Run the vaccination load and return its audit table: per batch rows read, rejected and kept."""
    lake = _lake(spark, "audit_vaccination_loads", lake_dir)
    silver.load_vaccination_batches(
        spark, tables.vaccination_feed(spark, data_dir), tables.location_aliases(spark, data_dir), lake
    )
    return silver.audit_table(spark, lake.vaccination_silver)


def publish_silver_views(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Build both silver tables and publish the dashboard views over them; one row per view with what it holds."""
    lake = _lake(spark, "publish_silver_views", lake_dir)
    aliases = tables.location_aliases(spark, data_dir)
    silver.load_case_batches(spark, tables.case_feed(spark, data_dir), aliases, lake)
    silver.load_vaccination_batches(spark, tables.vaccination_feed(spark, data_dir), aliases, lake)
    return stored_views.publish_silver_views(spark, lake)


def cohort_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the dashboard views over the panels, and compare the cohort countries from them in a later session."""
    stored_views.publish_panel_views(spark, data_dir)
    return stored_views.cohort_scorecard(spark.newSession())


def roll_back_delivery(
    spark: SparkSession, data_dir: str, batches: Iterable[int] | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Load every delivered case row, then take faulty batches back out; the days that this changes.

    ``batches`` are their ids, by default those with a row that arrived on the last day of arrivals.
    """
    lake = _lake(spark, "roll_back_delivery", lake_dir)
    feed = tables.case_feed(spark, data_dir)
    silver.load_case_batches(spark, feed, tables.location_aliases(spark, data_dir), lake)
    if batches is not None:
        faulty = spark.createDataFrame([(batch,) for batch in batches], "batch_id long")
    else:
        days = feed.groupBy("batch_id").agg(F.max(F.to_date("arrived_at")).alias("day"))
        faulty = days.join(days.agg(F.max("day").alias("day")), "day").select("batch_id")
    return silver.withdraw_case_batches(spark, faulty, lake)


def load_csv_bronze(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Write the lines of the landed CSV case files to bronze, refused ones set aside, and read bronze back."""
    lake = _lake(spark, "load_csv_bronze", lake_dir)
    landed.add_landed_files(tables.read_table(spark, data_dir, "case_feed_csv"), schemas.CASE_FEED_COLUMNS, lake.landed_cases)
    return landed.landed_rows(spark, schemas.CASE_FEED_COLUMNS, lake.landed_cases)


def run_daily_load(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """The whole daily run, from landed case files and vaccination rows to both silver tables side by side."""
    lake = _lake(spark, "run_daily_load", lake_dir)
    daily.run_daily_load(
        spark, tables.read_table(spark, data_dir, "case_feed_csv"), tables.vaccination_feed(spark, data_dir),
        tables.location_aliases(spark, data_dir), lake,
    )
    return daily.silver_side_by_side(spark, lake)


# Streams -------------------------------------------------------------------------


def ingest_case_feed(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Stream the case deliveries into bronze exactly once and read bronze back."""
    lake = _lake(spark, "ingest_case_feed", lake_dir)
    stream = ingest.read_delivery_stream(spark, tables.table_stream_path(data_dir, "case_feed"), schemas.CASE_FEED)
    ingest.ingest_to_bronze(stream, lake.case_bronze, lake.checkpoint("case_bronze"))
    return bronze.stored_rows(spark, lake.case_bronze, schemas.CASE_FEED)


def ingest_vaccination_feed(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Stream the vaccination deliveries into bronze exactly once and read bronze back."""
    lake = _lake(spark, "ingest_vaccination_feed", lake_dir)
    stream = ingest.read_delivery_stream(
        spark, tables.table_stream_path(data_dir, "vaccination_feed"), schemas.VACCINATION_FEED
    )
    ingest.ingest_to_bronze(stream, lake.vaccination_bronze, lake.checkpoint("vaccination_bronze"))
    return bronze.stored_rows(spark, lake.vaccination_bronze, schemas.VACCINATION_FEED)


def ingest_csv_feed(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Stream the landed CSV case files into bronze exactly once and read bronze back."""
    lake = _lake(spark, "ingest_csv_feed", lake_dir)
    stream = ingest.read_delivery_stream(spark, tables.table_stream_path(data_dir, "case_feed_csv"), schemas.LANDED_FILES)
    ingest.ingest_landed_files(stream, schemas.CASE_FEED_COLUMNS, lake.landed_cases, lake.checkpoint("landed_cases"))
    return landed.landed_rows(spark, schemas.CASE_FEED_COLUMNS, lake.landed_cases)


def upsert_case_silver_stream(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Stream the case deliveries through cleansing into silver by key and read silver back."""
    lake = _lake(spark, "upsert_case_silver_stream", lake_dir)
    stream = ingest.read_delivery_stream(spark, tables.table_stream_path(data_dir, "case_feed"), schemas.CASE_FEED)
    ingest.upsert_case_silver(
        stream, tables.location_aliases(spark, data_dir), lake, lake.checkpoint("case_silver")
    )
    return silver.case_silver(spark, lake)
