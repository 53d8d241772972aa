"""Golden values of the analyses on a hand-built panel.

The panel is invented for the test: three countries (Alpha, Beta, Gamma) and
one aggregate area (World) in January 2021.  Every row is a case row; only
rows with vaccination figures are vaccination rows.  It pins the semantics
that are easy to get wrong: cumulative versus daily ratios, the join before
the running sums, RANGE running totals, dose counts passing 100 per 100
people, the two kinds of 7-row averages, exact half-up rounding, zero
populations and NULLs that are never replaced by zero.
"""

from __future__ import annotations

import datetime as dt

import pytest

from panelkit import schemas
from panelkit.plans import analyses

COHORT = ["Alpha", "Beta", "Gamma"]

# continent, location, day, population, new_cases, new_deaths, total_cases, total_deaths,
# then vaccination text (new_vaccinations, people_vaccinated, people_fully_vaccinated) or None.
ROWS = [
    ("North", "Alpha", 1, 4000, 0, 0, 0, 0, (None, None, None)),
    ("North", "Alpha", 2, 4000, 70, 1, 70, 1, ("1000", "1,000", "0")),
    ("North", "Alpha", 3, 4000, None, 5, 70, 6, ("1000", "1,500", "500")),
    ("North", "Alpha", 4, 4000, 140, 9, 210, 15, None),
    ("North", "Alpha", 5, 4000, 35, 5, 245, 20, (None, None, None)),
    ("North", "Alpha", 6, 4000, 14, 0, 259, 20, ("1500", "2,000", "1,500")),
    ("North", "Alpha", 7, 4000, 7, 2, 266, 22, ("400", "2,200", "1,700")),
    ("North", "Alpha", 8, 4000, 21, 1, 287, 23, ("300", "2,400", "1,800")),
    ("North", "Alpha", 12, 4000, -7, 0, 280, 23, ("200", "2,500", "1,900")),
    ("North", "Beta", 1, 20000, 201, None, 201, None, ("10", "10", None)),
    ("North", "Beta", 2, 20000, 0, None, 201, None, ("10", "20", None)),
    ("South", "Gamma", 1, 0, 5, 1, 5, 1, ("1", "1", "0")),
    (None, "World", 1, 24000, 206, 1, 206, 1, None),
]


def day(n: int) -> dt.date:
    return dt.date(2021, 1, n)


@pytest.fixture(scope="module")
def panels(spark):
    cases = spark.createDataFrame(
        [
            (loc[:2].upper(), cont, loc, day(d), pop, tc, nc, td, nd)
            for cont, loc, d, pop, nc, nd, tc, td, _ in ROWS
        ],
        schemas.DEATH_PANEL,
    )
    vaccinations = spark.createDataFrame(
        [
            (loc, loc[:2].upper(), day(d), None, v[0], v[1], v[2], None)
            for _, loc, d, *_rest, v in ROWS
            if v is not None
        ],
        schemas.VACCINATION_PANEL,
    )
    return cases, vaccinations


def by(rows, *keys):
    return {tuple(getattr(r, k) for k in keys): r for r in rows}


def test_row_counts_by_level(panels):
    cases, _ = panels
    assert analyses.country_records(cases).count() == 12
    assert analyses.case_overview(cases).count() == 13


def test_case_fatality_divides_cumulative_totals(panels):
    cases, _ = panels
    got = by(analyses.case_fatality_series(cases, "Alpha").collect(), "record_date")
    assert got[(day(1),)].death_pct is None
    assert got[(day(2),)].death_pct == 1.43
    assert got[(day(12),)].death_pct == 8.21


def test_infection_rate_rounds_half_up(panels):
    cases, _ = panels
    got = by(analyses.infection_rate_series(cases, "Alpha").collect(), "record_date")
    assert got[(day(5),)].infected_pct == 6.13
    assert got[(day(12),)].infected_pct == 7.0


def test_peak_infection_ranking_mixes_levels_in_order(panels):
    cases, _ = panels
    got = [(r.location, r.max_infection_cnt, r.infected_pct) for r in analyses.peak_infection_ranking(cases).collect()]
    assert got == [("Alpha", 287, 7.18), ("Beta", 201, 1.01), ("World", 206, 0.86), ("Gamma", 5, None)]
    cohort = [r.location for r in analyses.cohort_infection_ranking(cases, COHORT).collect()]
    assert cohort == ["Alpha", "Beta", "Gamma"]


def test_area_death_ranking_keeps_only_areas(panels):
    cases, _ = panels
    assert [tuple(r) for r in analyses.area_death_ranking(cases).collect()] == [("World", 1)]


def test_global_daily_fatality_sums_countries(panels):
    cases, _ = panels
    got = by(analyses.global_daily_fatality(cases).collect(), "record_date")
    assert tuple(got[(day(1),)])[1:] == (206, 1, 0.49)
    assert tuple(got[(day(3),)])[1:] == (None, 5, None)
    assert tuple(got[(day(12),)])[1:] == (-7, 0, 0.0)


def test_cumulative_doses_over_joined_rows(panels):
    cases, vaccinations = panels
    got = [r.rolling_ppl_vac for r in analyses.cumulative_doses(cases, vaccinations, "Alpha").collect()]
    assert got == [None, 1000, 2000, 2000, 3500, 3900, 4200, 4400]


def test_doses_vs_case_trend_divides_by_seven_always(panels):
    cases, vaccinations = panels
    got = by(analyses.doses_vs_case_trend(cases, vaccinations, "Alpha").collect(), "report_date")
    assert (got[(day(1),)].pct_vaccinated, got[(day(1),)].avg_weekly_cases) == (None, 0.0)
    assert (got[(day(2),)].pct_vaccinated, got[(day(2),)].avg_weekly_cases) == (25.0, 10.0)
    assert (got[(day(12),)].pct_vaccinated, got[(day(12),)].avg_weekly_cases) == (110.0, 20.0)


def test_half_dosed_mortality(panels):
    cases, vaccinations = panels
    got = [tuple(r) for r in analyses.half_dosed_mortality(cases, vaccinations, COHORT).collect()]
    assert got == [("Gamma", day(1), None), ("Alpha", day(3), 0.15)]


def test_peak_death_outcomes(panels):
    cases, vaccinations = panels
    got = {r.country: tuple(r)[1:] for r in analyses.peak_death_outcomes(cases, vaccinations, COHORT).collect()}
    assert got["Alpha"] == (day(3), 5, 37.5, 12.5, 0.15, 1.75, 8.57)
    assert got["Beta"] == (day(1), None, 0.05, None, None, 1.01, None)
    assert got["Gamma"] == (day(1), 1, None, None, None, None, 20.0)


def test_incidence_means_non_null_rates(panels):
    cases, _ = panels
    got = by(analyses.incidence_per_100k(cases, COHORT).collect(), "location", "record_date")
    assert [got[("Alpha", day(d))].avg7_cases_per_100k for d in (2, 3, 4, 12)] == [875.0, 875.0, 1750.0, 875.0]


def test_coverage_milestones_use_people_and_sort_nulls_first(panels):
    cases, vaccinations = panels
    got = [tuple(r) for r in analyses.coverage_milestones(cases, vaccinations, COHORT).collect()]
    assert got == [
        ("Beta", None, None, None),
        ("Gamma", day(1), day(1), day(1)),
        ("Alpha", day(2), day(6), None),
    ]


def test_top_coverage_breaks_ties_by_name(spark):
    vaccinations = spark.createDataFrame(
        [("B", "B", day(1), None, None, None, None, 50.0), ("A", "A", day(1), None, None, None, None, 50.0),
         ("C", "C", day(1), None, None, None, None, 40.0), ("D", "D", day(1), None, None, None, None, None),
         ("C", "C", day(2), None, None, None, None, 60.0)],
        schemas.VACCINATION_PANEL,
    )
    got = [tuple(r) for r in analyses.top_coverage(vaccinations, 2).collect()]
    assert got == [("C", 60.0), ("A", 50.0)]


def test_running_totals_share_duplicate_dates_and_pass_32_bits(spark):
    big = 2_000_000_000
    cases = spark.createDataFrame(
        [("CA", "North", "Alpha", day(1), 10, 1, 1, 1, 1), ("CA", "North", "Alpha", day(1), 10, 1, 1, 1, 1),
         ("CA", "North", "Alpha", day(2), 10, 1, 1, 1, 1)],
        schemas.DEATH_PANEL,
    )
    vaccinations = spark.createDataFrame(
        [("Alpha", "CA", day(1), None, str(big), None, None, None),
         ("Alpha", "CA", day(2), None, str(big), None, None, None)],
        schemas.VACCINATION_PANEL,
    )
    got = [r.rolling_ppl_vac for r in analyses.cumulative_doses(cases, vaccinations, "Alpha").collect()]
    # Two case rows on day 1 pair with the vaccination row twice; both share one total.
    assert got == [2 * big, 2 * big, 3 * big]


def test_empty_input_gives_empty_results(spark):
    cases = spark.createDataFrame([], schemas.DEATH_PANEL)
    vaccinations = spark.createDataFrame([], schemas.VACCINATION_PANEL)
    assert analyses.peak_death_outcomes(cases, vaccinations).count() == 0
    assert analyses.coverage_milestones(cases, vaccinations).count() == 0
    assert analyses.global_daily_fatality(cases).count() == 0
