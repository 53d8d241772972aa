"""The dashboard views, stored as SQL in the session catalog.

Every session of the catalog can read them (with a Hive metastore, later applications
too), and they read their tables anew each time, so they show later loads.  The same
four queries stand over the panels as imported, in a database of their own, and over
the silver tables.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import defaults
from panelkit.functions.parsing import WHITE_SPACE
from panelkit.plans import silver
from panelkit.sources.tables import table_path

# Rows of a location and day that both tables report, with running totals up to each day.
_JOINED = """
WITH c AS ({cases}), v AS ({vaccinations}), joined AS (
  SELECT c.continent, c.location, c.date, c.population, c.new_cases, c.new_deaths,
         v.new_vaccinations, v.people_vaccinated, v.people_fully_vaccinated,
         sum(v.new_vaccinations) OVER days AS doses,
         sum(c.new_deaths) OVER days AS deaths,
         sum(c.new_cases) OVER days AS cases
  FROM c JOIN v ON c.location = v.location AND c.date = v.date
  WHERE c.continent IS NOT NULL AND c.location IN ({locations})
  WINDOW days AS (PARTITION BY c.location ORDER BY c.date)
)
"""

_STATUS = """
SELECT continent, location, date AS report_date, population, people_vaccinated,
       people_fully_vaccinated, doses AS rolling_ppl_vac
FROM joined
"""


def _pct(part: str, whole: str) -> str:
    """A percentage rounded to 2 places, half away from zero; decimal, so that ties are exact."""
    return f"CAST(round(100 * CAST({part} AS decimal(20,0)) / nullif(CAST({whole} AS decimal(20,0)), 0), 2) AS double)"


_TREND = f"""
SELECT date AS report_date, {_pct("doses", "population")} AS pct_vaccinated,
       CAST(round(CAST(sum(new_cases) OVER (
         PARTITION BY location
         ORDER BY date, new_cases, population, new_deaths, new_vaccinations, people_vaccinated, people_fully_vaccinated
         ROWS 6 PRECEDING) AS decimal(20,0)) / 7, 2) AS double) AS avg_weekly_cases
FROM joined
"""

_HALF_DOSED = f"""
SELECT location AS country, first.date AS date_50pct_vaccinated, {_pct("first.deaths", "first.population")} AS pct_died_to_date
FROM (SELECT location, min(struct(date, population, deaths)) AS first FROM joined WHERE doses >= population * 0.5 GROUP BY location)
"""

_PEAK_DEATHS = f"""
SELECT location AS country, date AS peak_death_date, new_deaths AS peak_death_count,
       {_pct("people_vaccinated", "population")} AS pct_at_least_one_dose,
       {_pct("people_fully_vaccinated", "population")} AS pct_fully_vaccinated,
       {_pct("deaths", "population")} AS pct_died_to_date,
       {_pct("cases", "population")} AS pct_cases_to_date,
       {_pct("deaths", "cases")} AS case_fatality_ratio_pct
FROM (SELECT *, row_number() OVER (
        PARTITION BY location
        ORDER BY new_deaths DESC, date, population DESC, new_cases DESC, people_vaccinated DESC, people_fully_vaccinated DESC) AS place
      FROM joined)
WHERE place = 1
"""

# View name: its query, whether it covers the cohort or the focus country, and its date column.
_VIEWS = {
    "view_vaccination_status": (_STATUS, True, "report_date"),
    "view_doses_vs_case_trend": (_TREND, False, "report_date"),
    "view_half_dosed_mortality": (_HALF_DOSED, True, "date_50pct_vaccinated"),
    "view_peak_death_outcomes": (_PEAK_DEATHS, True, "peak_death_date"),
}

PANEL_DATABASE = "panels"


def _publish(
    spark: SparkSession, database: str | None, cases: str, vaccinations: str, cohort: Iterable[str], entity: str
) -> DataFrame:
    cohort = list(cohort)
    reports = []
    for view, (query, whole_cohort, date) in _VIEWS.items():
        quoted = [place.replace("\\", "\\\\").replace("'", "\\'") for place in (cohort if whole_cohort else [entity])]
        joined = _JOINED.format(cases=cases, vaccinations=vaccinations, locations=", ".join(f"'{q}'" for q in quoted))
        name = f"{database}.{view}" if database else view
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {joined} {query}")
        reports.append(
            spark.table(name).agg(F.count(F.lit(1)).alias("rows"), F.min(date).alias("first_date"), F.max(date).alias("last_date"))
            .select(F.lit(view).alias("view"), "rows", "first_date", "last_date")
        )
    return reduce(DataFrame.unionByName, reports)


def _latest_rows(table: str) -> str:
    """The latest rows of a silver table.  The list of loads comes first, so that all the rows it names are found."""
    return f"""
      SELECT rows.* FROM (
        SELECT month, max(load) AS load FROM (SELECT explode(months) AS month, load FROM parquet.`{table}/loads` WHERE status != 'failed')
        GROUP BY month
      ) current JOIN parquet.`{table}/latest` rows ON rows.month = current.month AND rows.load = current.load
      WHERE rows.location IS NOT NULL"""


def publish_silver_views(
    spark: SparkSession,
    lake: silver.Lake,
    cohort: Iterable[str] = defaults.G7_COHORT,
    entity: str = defaults.FOCUS_ENTITY,
) -> DataFrame:
    """Create or replace the four views over silver; return one row per view with its rows and first and last date.

    Silver tables that nothing was loaded into yet are created empty.
    """
    silver.create_tables(spark, lake)
    return _publish(spark, None, _latest_rows(lake.case_silver), _latest_rows(lake.vaccination_silver), cohort, entity)


def _parsed_count(column: str) -> str:
    """Count text as a 64-bit integer: trimmed, without thousands commas; anything else is NULL."""
    space = "".join(f"\\u{ord(c):04x}" for c in WHITE_SPACE)
    text = f"replace(trim(BOTH '{space}' FROM {column}), ',', '')"
    return f"CASE WHEN {text} RLIKE '^-?[0-9]+([.]0+)?$' THEN try_cast(split_part({text}, '.', 1) AS bigint) END AS {column}"


def publish_panel_views(
    spark: SparkSession,
    data_dir: str,
    cohort: Iterable[str] = defaults.G7_COHORT,
    entity: str = defaults.FOCUS_ENTITY,
) -> DataFrame:
    """Create or replace the four views over the panels of ``data_dir`` in the database ``panels``; report as above."""
    counts = ", ".join(_parsed_count(c) for c in ("new_vaccinations", "people_vaccinated", "people_fully_vaccinated"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {PANEL_DATABASE}")
    return _publish(
        spark, PANEL_DATABASE,
        f"SELECT * FROM parquet.`{table_path(data_dir, 'death_panel')}`",
        f"SELECT location, date, {counts} FROM parquet.`{table_path(data_dir, 'vaccination_panel')}`",
        cohort, entity,
    )


def cohort_scorecard(spark: SparkSession) -> DataFrame:
    """One row per cohort country, read from the views over the panels: doses, milestones and deadliest day."""
    return spark.sql(f"""
      SELECT s.location AS country, s.last_report_date, s.doses, s.date_50pct_people,
             h.date_50pct_vaccinated AS date_50pct_doses,
             p.peak_death_date, p.peak_death_count, p.case_fatality_ratio_pct
      FROM (
        SELECT location, max(report_date) AS last_report_date, max_by(rolling_ppl_vac, report_date) AS doses,
               min(CASE WHEN people_vaccinated >= population * 0.5 THEN report_date END) AS date_50pct_people
        FROM {PANEL_DATABASE}.view_vaccination_status GROUP BY location
      ) s
      LEFT JOIN {PANEL_DATABASE}.view_half_dosed_mortality h ON h.country = s.location
      LEFT JOIN {PANEL_DATABASE}.view_peak_death_outcomes p ON p.country = s.location
    """)
