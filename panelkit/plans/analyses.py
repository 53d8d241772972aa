"""The analyses over the case and vaccination panels.

Every function takes DataFrames (the typed case panel ``cases`` and the
vaccination panel ``vaccinations``, raw or silver) plus parameters, and
returns a lazy DataFrame.  Nothing is collected; Spark plans the whole query.

Shares are ``pct(a, b)``: ``100 * a / b`` computed exactly and rounded half
away from zero to two places, NULL when ``a`` or ``b`` is NULL or ``b`` is 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit import defaults
from panelkit.functions.ratios import at_least_fraction, pct, rounded_ratio
from panelkit.operators.panel import (
    filter_areas,
    filter_cohort,
    filter_countries,
    filter_entity,
    group_max,
    group_sum,
    sort_ascending,
    sort_descending,
    threshold_dates,
    top_k,
)
from panelkit.operators.series import cut_series, first_crossing, peak_row
from panelkit.plans.joined import (
    KEY,
    case_side,
    daily_joined_totals,
    joined_rows,
    vaccination_side,
)

# Fixed tie-break for rows sharing a location and date in row-counting windows.
CASE_ROW_ORDER = ("date", "new_cases", "new_deaths", "population", "total_cases", "total_deaths", "iso_code")


def _row_order(columns: Iterable[str]) -> list:
    return [F.asc_nulls_first(c) for c in columns]


def country_records(cases: DataFrame) -> DataFrame:
    """All country rows (continent not NULL), every column, by continent, location, date."""
    return sort_ascending(filter_countries(cases), ["continent", "location", "date"])


def case_overview(cases: DataFrame) -> DataFrame:
    """Core measures of every row, aggregate areas included, by location and date."""
    out = cases.select(
        "location",
        F.col("date").alias("record_date"),
        "total_cases",
        "new_cases",
        "total_deaths",
        "population",
    )
    return sort_ascending(out, ["location", "record_date"])


def case_fatality_series(cases: DataFrame, entity: str = defaults.FOCUS_ENTITY) -> DataFrame:
    """Cumulative deaths as a share of cumulative cases, per report row of one location."""
    out = filter_entity(cases, entity).select(
        "location",
        F.col("date").alias("record_date"),
        "total_cases",
        "total_deaths",
        pct("total_deaths", "total_cases").alias("death_pct"),
    )
    return sort_ascending(out, ["record_date"])


def infection_rate_series(cases: DataFrame, entity: str = defaults.FOCUS_ENTITY) -> DataFrame:
    """Cumulative cases as a share of population, per report row of one location."""
    out = filter_entity(cases, entity).select(
        "location",
        F.col("date").alias("record_date"),
        "total_cases",
        "population",
        pct("total_cases", "population").alias("infected_pct"),
    )
    return sort_ascending(out, ["record_date"])


def peak_infection_ranking(cases: DataFrame) -> DataFrame:
    """Highest cumulative case count per (location, population) and its share of population.

    Areas are included.  Population is a grouping key, so a location whose
    population changed appears once per value (a NULL population is its own
    group).  The maximum of a stock is not its latest value after a revision.
    """
    peaks = group_max(cases, ["location", "population"], "total_cases", "max_infection_cnt")
    out = peaks.withColumn("infected_pct", pct("max_infection_cnt", "population"))
    return sort_descending(out, "infected_pct", "location", "population")


def cohort_infection_ranking(
    cases: DataFrame, cohort: Iterable[str] = defaults.G7_COHORT
) -> DataFrame:
    """The peak infection ranking restricted to a cohort of locations."""
    return peak_infection_ranking(filter_cohort(cases, cohort))


def area_death_ranking(cases: DataFrame) -> DataFrame:
    """Highest cumulative deaths of each aggregate area (rows without a continent)."""
    out = group_max(filter_areas(cases), ["location"], "total_deaths", "max_deaths")
    return sort_descending(out, "max_deaths", "location")


def global_daily_fatality(cases: DataFrame) -> DataFrame:
    """New cases and deaths summed over countries per day, and deaths as a share of cases.

    Areas are left out so that published roll-ups are not counted twice.
    Negative flows (downward revisions) are kept; an all-NULL day sums to NULL.
    """
    daily = group_sum(
        filter_countries(cases),
        ["date"],
        {"daily_cases": "new_cases", "daily_deaths": "new_deaths"},
    )
    out = daily.select(
        F.col("date").alias("record_date"),
        "daily_cases",
        "daily_deaths",
        pct("daily_deaths", "daily_cases").alias("death_pct"),
    )
    return sort_ascending(out, ["record_date"])


def incidence_per_100k(
    cases: DataFrame,
    cohort: Iterable[str] = defaults.G7_COHORT,
    n: int = defaults.TRAILING_ROWS,
) -> DataFrame:
    """Trailing ``n``-row mean of daily cases and deaths per 100,000 people.

    Per row the rate is ``100000 * new / population`` (NULL when either is
    NULL or population is 0); the mean is over the non-NULL rates of this row
    and the ``n - 1`` rows before it.  When the frame's rates share one
    population the mean is taken exactly as ``100000 * sum / (count * pop)``;
    otherwise the per-row rates are averaged as decimals.
    """
    rows = cut_series(filter_cohort(filter_countries(cases), cohort), n)
    w = (
        Window.partitionBy("location", "_block")
        .orderBy(*_row_order(CASE_ROW_ORDER))
        .rowsBetween(1 - n, Window.currentRow)
    )
    usable = F.col("population").isNotNull() & (F.col("population") != 0)

    def trailing_rate(value: str):
        v = F.when(usable, F.col(value))
        p = F.when(v.isNotNull(), F.col("population"))
        total, count = F.sum(v).over(w), F.count(v).over(w)
        low, high = F.min(p).over(w), F.max(p).over(w)
        rate = F.lit(100000).cast("decimal(7,0)") * v.cast("decimal(20,0)") / p.cast("decimal(20,0)")
        mixed = F.round(F.avg(rate).over(w), 2).cast("double")
        return F.when(count > 0, F.when(low == high, rounded_ratio(total, count * low, 100000)).otherwise(mixed))

    out = rows.select(
        "location",
        F.col("date").alias("record_date"),
        trailing_rate("new_cases").alias("avg7_cases_per_100k"),
        trailing_rate("new_deaths").alias("avg7_deaths_per_100k"),
        "_own",
    ).where("_own").drop("_own")
    return sort_ascending(out, ["location", "record_date"])


def top_coverage(vaccinations: DataFrame, k: int = defaults.TOP_K) -> DataFrame:
    """The ``k`` locations with the highest peak share of people vaccinated at least once.

    Locations without any share are dropped; ties go to the location name.
    """
    peaks = (
        vaccinations.where(F.col("people_vaccinated_per_hundred").isNotNull())
        .groupBy(F.col("location").alias("country"))
        .agg(F.max("people_vaccinated_per_hundred").alias("pct_vaccinated"))
    )
    return top_k(peaks, "pct_vaccinated", k, "country")


# Joined analyses -----------------------------------------------------------------


def vaccination_status(
    cases: DataFrame, vaccinations: DataFrame, cohort: Iterable[str] = defaults.G7_COHORT
) -> DataFrame:
    """Daily coverage and running doses for cohort countries, one row per joined row.

    ``rolling_ppl_vac`` counts doses, not people, despite its name: it is the
    running sum of daily doses and can pass the population.
    """
    cohort = list(cohort)
    rows = joined_rows(case_side(cases, cohort), vaccination_side(vaccinations, cohort))
    return rows.select(
        "continent",
        "location",
        F.col("date").alias("report_date"),
        "population",
        "people_vaccinated",
        "people_fully_vaccinated",
        F.col("rolling_doses").alias("rolling_ppl_vac"),
    )


def cumulative_doses(
    cases: DataFrame, vaccinations: DataFrame, entity: str = defaults.FOCUS_ENTITY
) -> DataFrame:
    """Running total of doses for one country over its joined case and vaccination rows."""
    rows = joined_rows(case_side(cases, [entity]), vaccination_side(vaccinations, [entity]))
    out = rows.select(
        "continent",
        "location",
        F.col("date").alias("record_date"),
        "population",
        "new_vaccinations",
        F.col("rolling_doses").alias("rolling_ppl_vac"),
    )
    return sort_ascending(out, ["record_date", "population", "new_vaccinations"])


def doses_vs_case_trend(
    cases: DataFrame,
    vaccinations: DataFrame,
    entity: str = defaults.FOCUS_ENTITY,
    n: int = defaults.TRAILING_ROWS,
    ordered: bool = True,
) -> DataFrame:
    """Running doses per 100 people beside an ``n``-row case sum divided by ``n``.

    The divisor is always ``n``, so the first rows of the series and frames
    holding NULLs are understated, as in the original weekly trend.  Doses
    can pass 100 per 100 people.
    """
    rows = cut_series(joined_rows(case_side(cases, [entity]), vaccination_side(vaccinations, [entity])), n)
    order = ("date", "new_cases", "population", "new_deaths", "new_vaccinations",
             "people_vaccinated", "people_fully_vaccinated")
    w = (
        Window.partitionBy("location", "_block")
        .orderBy(*_row_order(order))
        .rowsBetween(1 - n, Window.currentRow)
    )
    out = rows.select(
        F.col("date").alias("report_date"),
        pct("rolling_doses", "population").alias("pct_vaccinated"),
        rounded_ratio(F.sum("new_cases").over(w), F.lit(n)).alias("avg_weekly_cases"),
        "_own",
    ).where("_own").drop("_own")
    return sort_ascending(out, ["report_date", "pct_vaccinated", "avg_weekly_cases"]) if ordered else out


def half_dosed_mortality(
    cases: DataFrame,
    vaccinations: DataFrame,
    cohort: Iterable[str] = defaults.G7_COHORT,
    fraction: str = defaults.HALF_FRACTION,
    ordered: bool = True,
) -> DataFrame:
    """First joined day each cohort country's running doses reach ``fraction`` of its population.

    Returns the date and the running deaths as a population share on that
    day.  Countries never reaching it are absent.  A population of 0 is
    reached by any non-negative dose total and gives a NULL share.  When case
    rows of that day disagree on population the smallest one is used.
    """
    cohort = list(cohort)
    c = case_side(cases, cohort)
    totals = daily_joined_totals(c, vaccination_side(vaccinations, cohort))
    candidates = (
        c.select(*KEY, "population")
        .distinct()
        .join(totals, KEY, "inner")
        .select(*KEY, "population", "rolling_deaths", "rolling_doses")
    )
    first = first_crossing(candidates, at_least_fraction("rolling_doses", "population", fraction))
    out = first.select(
        F.col("location").alias("country"),
        F.col("date").alias("date_50pct_vaccinated"),
        pct("rolling_deaths", "population").alias("pct_died_to_date"),
    )
    return sort_ascending(out, ["date_50pct_vaccinated", "country"]) if ordered else out


def peak_death_outcomes(
    cases: DataFrame,
    vaccinations: DataFrame,
    cohort: Iterable[str] = defaults.G7_COHORT,
    ordered: bool = True,
) -> DataFrame:
    """Each cohort country's deadliest joined day and the shares on that day.

    The peak is the joined row with the most new deaths (NULLs last), the
    earliest day on ties; a country whose deaths are all NULL still gives its
    earliest joined row.  Coverage is that day's value, not carried forward.
    Running deaths and cases count joined rows only, so a day without a
    vaccination row adds nothing.  When several rows tie on the peak day, the
    case row with the larger remaining values and the vaccination row with
    the larger people counts are taken.
    """
    cohort = list(cohort)
    c = case_side(cases, cohort)
    v = vaccination_side(vaccinations, cohort)
    largest = F.max(F.struct("new_deaths", "population", "new_cases")).alias("_case")
    people = F.max(F.struct("people_vaccinated", "people_fully_vaccinated")).alias("_people")
    days = daily_joined_totals(c, v, [largest], [people])
    peak = peak_row(days.select("*", "_case.new_deaths", "_case.population"), "new_deaths")
    out = peak.select(
        F.col("location").alias("country"),
        F.col("date").alias("peak_death_date"),
        F.col("new_deaths").alias("peak_death_count"),
        pct("_people.people_vaccinated", "population").alias("pct_at_least_one_dose"),
        pct("_people.people_fully_vaccinated", "population").alias("pct_fully_vaccinated"),
        pct("rolling_deaths", "population").alias("pct_died_to_date"),
        pct("rolling_cases", "population").alias("pct_cases_to_date"),
        pct("rolling_deaths", "rolling_cases").alias("case_fatality_ratio_pct"),
    )
    return sort_ascending(out, ["country"]) if ordered else out


def coverage_milestones(
    cases: DataFrame,
    vaccinations: DataFrame,
    cohort: Iterable[str] = defaults.G7_COHORT,
    fractions: Mapping[str, str] | None = None,
) -> DataFrame:
    """First days on which people vaccinated reach 25, 50 and 75 % of population.

    Reads the joined cohort rows of the vaccination status view.  A day
    qualifies when some joined pair has ``people_vaccinated >= population *
    fraction``; for non-negative fractions that holds exactly when the day's
    largest people count reaches its smallest population times the fraction,
    so each side is reduced to one row per day before the join.  A country
    that never reaches a milestone has NULL there and sorts first.
    """
    cohort = list(cohort)
    fractions = dict(fractions or {
        f"date_{int(float(f) * 100)}pct": f for f in defaults.MILESTONE_FRACTIONS
    })
    c_day = case_side(cases, cohort).groupBy(*KEY).agg(F.min("population").alias("population"))
    v_day = vaccination_side(vaccinations, cohort).groupBy(*KEY).agg(
        F.max("people_vaccinated").alias("people_vaccinated")
    )
    day = c_day.join(v_day, KEY, "inner")
    out = threshold_dates(day, ["location"], "people_vaccinated", "population", fractions)
    middle = list(fractions)[len(fractions) // 2]
    return out.orderBy(F.asc_nulls_first(middle), F.asc("location"))


def with_coverage(days: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Add ``coverage``, the share vaccinated last published for the location up to the row's ``date``.

    The shares are first reduced to one row per location and day, so where ``days``
    is reduced too, the calendar bounds the rows of a window.
    """
    share = F.col("people_vaccinated_per_hundred")
    published = vaccinations.where(share.isNotNull() & ~F.isnan(share) & F.col("location").isNotNull() & F.col("date").isNotNull())
    published = published.groupBy("location", "date").agg(F.max(share).alias("coverage"))
    so_far = Window.partitionBy("location").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = days.withColumn("_wanted", F.lit(True)).unionByName(published, allowMissingColumns=True)
    return known.withColumn("coverage", F.last("coverage", ignorenulls=True).over(so_far)).where("_wanted").drop("_wanted")


def fatality_by_coverage(cases: DataFrame, vaccinations: DataFrame, steps: Iterable[int] = (0, 25, 50, 75)) -> DataFrame:
    """Deaths per case of each continent's countries, by the share vaccinated at the time.

    A day's coverage is the last one published for its location up to that day.
    Days before any coverage form a group of their own.
    """
    days = cases.where(F.col("continent").isNotNull()).groupBy("continent", "location", "date").agg(
        F.count(F.lit(1)).alias("country_days"), F.sum("new_cases").alias("cases"), F.sum("new_deaths").alias("deaths")
    )
    known = with_coverage(days, vaccinations)
    reached = F.greatest(F.lit(None).cast("int"), *[F.when(F.col("coverage") >= step, F.lit(step)) for step in steps])
    grouped = known.groupBy("continent", reached.alias("coverage_from")).agg(
        *[F.sum(c).alias(c) for c in ("country_days", "cases", "deaths")]
    )
    return grouped.withColumn("death_pct", pct("deaths", "cases"))
