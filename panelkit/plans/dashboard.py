"""Datasets behind the dashboard: the map drill-down, the trend lines and the
slicer's long table.

Each is a plain DataFrame a BI tool reads directly (or through a published
view); all aggregation happens in Spark.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit import defaults
from panelkit.functions.ratios import pct, per_capita, rounded_ratio
from panelkit.operators.panel import filter_countries
from panelkit.operators.series import cut_series
from panelkit.plans.analyses import CASE_ROW_ORDER
from panelkit.plans.joined import KEY, vaccination_side

DateLike = str | dt.date | None


def _in_range(df: DataFrame, start: DateLike, end: DateLike, column: str = "date") -> DataFrame:
    """Keep rows with ``start <= date <= end``; a missing bound is open."""
    if start is not None:
        df = df.where(F.col(column) >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col(column) <= F.lit(end).cast("date"))
    return df


def geo_drilldown(cases: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Cases, deaths and rates per 100,000 by country, continent and the world.

    Countries only.  Each country is first reduced to one row (sums of its
    flows in the date range, its largest population), so population counts
    once; a rollup over those rows then adds a row per continent and one for
    the world.  ``level`` is ``country``, ``continent`` or ``world``.
    """
    per_country = (
        _in_range(filter_countries(cases), start, end)
        .groupBy("continent", "location")
        .agg(
            F.max("iso_code").alias("iso_code"),
            F.max("population").alias("population"),
            F.sum("new_cases").alias("cases"),
            F.sum("new_deaths").alias("deaths"),
        )
    )
    rolled = per_country.rollup("continent", "location").agg(
        F.grouping_id().alias("_gid"),
        F.max("iso_code").alias("iso_code"),
        F.sum("population").alias("population"),
        F.sum("cases").alias("cases"),
        F.sum("deaths").alias("deaths"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("country"))
        .when(F.col("_gid") == 1, F.lit("continent"))
        .otherwise(F.lit("world"))
    )
    return rolled.select(
        level.alias("level"),
        "continent",
        "location",
        F.when(F.col("_gid") == 0, F.col("iso_code")).alias("iso_code"),
        F.col("population").cast("long").alias("population"),
        F.col("cases").cast("long").alias("cases"),
        F.col("deaths").cast("long").alias("deaths"),
        per_capita("cases", "population").alias("cases_per_100k"),
        per_capita("deaths", "population").alias("deaths_per_100k"),
    )


def trend_series(
    cases: DataFrame, vaccinations: DataFrame, n: int = defaults.TRAILING_ROWS
) -> DataFrame:
    """Trend lines for every country day: trailing means of cases and deaths, coverage.

    One row per case row of a country.  ``avg7_*`` is the mean of the
    non-NULL values over this row and the ``n - 1`` before it.  Coverage comes
    from the vaccination rows of the same location and day (the largest
    count when there are several) through a left join, so no case day is
    lost and days without vaccination data stay NULL.
    """
    rows = cut_series(filter_countries(cases), n)
    w = (
        Window.partitionBy("location", "_block")
        .orderBy(*[F.asc_nulls_first(c) for c in CASE_ROW_ORDER])
        .rowsBetween(1 - n, Window.currentRow)
    )
    people = (
        vaccination_side(vaccinations)
        .groupBy(*KEY)
        .agg(
            F.max("people_vaccinated").alias("_pv"),
            F.max("people_fully_vaccinated").alias("_pfv"),
        )
    )
    means = rows.select(
        *KEY, "population", "_own",
        rounded_ratio(F.sum("new_cases").over(w), F.count("new_cases").over(w)).alias("avg7_cases"),
        rounded_ratio(F.sum("new_deaths").over(w), F.count("new_deaths").over(w)).alias("avg7_deaths"),
    ).where("_own")
    return means.join(people, KEY, "left").select(
        *KEY, "avg7_cases", "avg7_deaths", pct("_pv", "population").alias("pct_one_dose"), pct("_pfv", "population").alias("pct_full")
    )


def slice_metrics(
    cases: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
    regions: Iterable[str] | None = None,
    metrics: Iterable[str] = defaults.SLICE_METRICS,
) -> DataFrame:
    """Long table of chosen metrics for a date range and chosen continents.

    Countries only; one row per case row and metric, NULL values kept and
    repeated rows kept.  The date and continent filters reach the scan.
    """
    metrics = list(metrics)
    unknown = set(metrics) - set(defaults.SLICE_METRICS)
    if unknown:
        raise ValueError(f"unknown metrics: {sorted(unknown)}")
    rows = _in_range(filter_countries(cases), start, end)
    if regions is not None:
        rows = rows.where(F.col("continent").isin(list(regions)))
    wide = rows.select("continent", "location", "date", *[F.col(m).cast("long") for m in metrics])
    return wide.unpivot(["continent", "location", "date"], metrics, "metric", "value")
