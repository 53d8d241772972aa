"""The case-vaccination join and the running totals over it.

The joined analyses pair every case row with every vaccination row of the
same location and day (an inner join: repeated keys multiply) and then keep
running totals of doses, deaths and cases over the joined rows, equal dates
sharing one total.  Those per-day sums never need the pairs themselves:
over the pairs of one key, the doses sum to ``case rows x doses of the
vaccination rows`` and the deaths to ``vaccination rows x deaths of the case
rows``.  So each side is first reduced to one row per (location, date) with a
map-side combined aggregate, the reduced sides are joined one-to-one, and the
running window runs over one row per report day.  A key delivered many times
therefore never lands whole in one task, and analyses that return one row
per country never materialise the pairs at all.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from panelkit.functions.parsing import parse_count
from panelkit.operators.panel import filter_cohort, filter_countries
from panelkit.operators.series import daily_running_totals

KEY = ["location", "date"]


def as_count(df: DataFrame, column: str) -> Column:
    """A count column as a 64-bit integer: text is parsed (bad text is NULL), numbers cast."""
    if isinstance(df.schema[column].dataType, StringType):
        return parse_count(column)
    return F.col(column).cast("long")


def case_side(cases: DataFrame, locations: Iterable[str] | None = None) -> DataFrame:
    """Country case rows with the columns the joined analyses use."""
    c = filter_countries(cases)
    if locations is not None:
        c = filter_cohort(c, locations)
    return c.select("continent", "location", "date", "population", "new_cases", "new_deaths")


def vaccination_side(vaccinations: DataFrame, locations: Iterable[str] | None = None) -> DataFrame:
    """Vaccination rows with parsed dose and people counts."""
    v = vaccinations
    if locations is not None:
        v = filter_cohort(v, locations)
    return v.select(
        "location",
        "date",
        as_count(v, "new_vaccinations").alias("new_vaccinations"),
        as_count(v, "people_vaccinated").alias("people_vaccinated"),
        as_count(v, "people_fully_vaccinated").alias("people_fully_vaccinated"),
    )


def daily_joined_totals(
    case_rows: DataFrame,
    vaccination_rows: DataFrame,
    case_columns: Sequence[Column] = (),
    vaccination_columns: Sequence[Column] = (),
) -> DataFrame:
    """One row per (location, date) present on both sides, with running totals.

    Columns: location, date, rolling_doses, rolling_deaths, rolling_cases, then
    further named aggregates of each side's rows of the day.
    Each running total is NULL until its first non-NULL contribution.
    """
    c_day = case_rows.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_c_rows"),
        F.sum("new_deaths").alias("_c_deaths"),
        F.sum("new_cases").alias("_c_cases"),
        *case_columns,
    )
    v_day = vaccination_rows.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_v_rows"),
        F.sum("new_vaccinations").alias("_v_doses"),
        *vaccination_columns,
    )
    further = [*c_day.columns[5:], *v_day.columns[4:]]
    day = c_day.join(v_day, KEY, "inner").select(
        *KEY,
        (F.col("_c_rows") * F.col("_v_doses")).alias("_doses"),
        (F.col("_v_rows") * F.col("_c_deaths")).alias("_deaths"),
        (F.col("_v_rows") * F.col("_c_cases")).alias("_cases"),
        *further,
    )
    running = daily_running_totals(
        day,
        {"rolling_doses": "_doses", "rolling_deaths": "_deaths", "rolling_cases": "_cases"},
    )
    return running.select(*KEY, "rolling_doses", "rolling_deaths", "rolling_cases", *further)


def joined_rows(case_rows: DataFrame, vaccination_rows: DataFrame) -> DataFrame:
    """Every joined (case row, vaccination row) pair with the day's running totals.

    This is the result itself for the per-row analyses; adaptive execution
    splits a hot key's partition when one side is much larger than the rest.
    """
    totals = daily_joined_totals(case_rows, vaccination_rows)
    return case_rows.join(vaccination_rows, KEY, "inner").join(totals, KEY, "inner")
