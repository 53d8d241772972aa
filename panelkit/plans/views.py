"""Published views: named, lazily evaluated results that dashboards and later
queries read by name.

A view stores no rows; reading it re-plans it over the current tables, so a
filter on the location reaches the scans while running totals stay correct.
Views are session temp views by default, or global temp views (readable from
every session of the application as ``global_temp.<name>``).
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit import defaults
from panelkit.plans import analyses

# Catalog names of the four published views.
VACCINATION_STATUS_VIEW = "vaccination_status"
DOSES_VS_CASE_TREND_VIEW = "doses_vs_case_trend"
HALF_DOSED_MORTALITY_VIEW = "half_dosed_mortality"
PEAK_DEATH_OUTCOMES_VIEW = "peak_death_outcomes"


def publish_view(df: DataFrame, name: str, global_view: bool = False) -> DataFrame:
    """Create or replace a named view of ``df`` and return the view read by name."""
    spark = df.sparkSession
    if global_view:
        df.createOrReplaceGlobalTempView(name)
        return spark.table(f"global_temp.{name}")
    df.createOrReplaceTempView(name)
    return spark.table(name)


def view_vaccination_status(
    cases: DataFrame,
    vaccinations: DataFrame,
    cohort: Iterable[str] = defaults.G7_COHORT,
    global_view: bool = False,
) -> DataFrame:
    """Publish daily coverage and running doses of the cohort countries."""
    return publish_view(
        analyses.vaccination_status(cases, vaccinations, cohort), VACCINATION_STATUS_VIEW, global_view
    )


def view_doses_vs_case_trend(
    cases: DataFrame,
    vaccinations: DataFrame,
    entity: str = defaults.FOCUS_ENTITY,
    global_view: bool = False,
) -> DataFrame:
    """Publish the focus country's doses per 100 people beside its weekly case trend."""
    return publish_view(
        analyses.doses_vs_case_trend(cases, vaccinations, entity, ordered=False), DOSES_VS_CASE_TREND_VIEW, global_view
    )


def view_half_dosed_mortality(
    cases: DataFrame,
    vaccinations: DataFrame,
    cohort: Iterable[str] = defaults.G7_COHORT,
    global_view: bool = False,
) -> DataFrame:
    """Publish the day each cohort country's doses reached half its population."""
    return publish_view(
        analyses.half_dosed_mortality(cases, vaccinations, cohort, ordered=False), HALF_DOSED_MORTALITY_VIEW, global_view
    )


def view_peak_death_outcomes(
    cases: DataFrame,
    vaccinations: DataFrame,
    cohort: Iterable[str] = defaults.G7_COHORT,
    global_view: bool = False,
) -> DataFrame:
    """Publish each cohort country's deadliest day and the shares on that day."""
    return publish_view(
        analyses.peak_death_outcomes(cases, vaccinations, cohort, ordered=False), PEAK_DEATH_OUTCOMES_VIEW, global_view
    )


def publish_views(
    cases: DataFrame,
    vaccinations: DataFrame,
    cohort: Iterable[str] = defaults.G7_COHORT,
    entity: str = defaults.FOCUS_ENTITY,
    global_view: bool = False,
) -> DataFrame:
    """Create or replace all four views; return one row per view with its row count.

    The counts are a lazy union of four aggregates, evaluated only when the
    returned DataFrame is.
    """
    cohort = list(cohort)
    published = {
        VACCINATION_STATUS_VIEW: view_vaccination_status(cases, vaccinations, cohort, global_view),
        DOSES_VS_CASE_TREND_VIEW: view_doses_vs_case_trend(cases, vaccinations, entity, global_view),
        HALF_DOSED_MORTALITY_VIEW: view_half_dosed_mortality(cases, vaccinations, cohort, global_view),
        PEAK_DEATH_OUTCOMES_VIEW: view_peak_death_outcomes(cases, vaccinations, cohort, global_view),
    }
    counts = [
        view.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view_name"), "rows")
        for name, view in published.items()
    ]
    return reduce(DataFrame.unionByName, counts)
