"""Dashboard datasets with parameters, diagnostics and row order on a small panel whose results were worked out by hand.

The panel is made up for the tests: two European countries, one in Asia, and the world as an area.
"""

from __future__ import annotations

import datetime as dt

import pytest

from panelkit import schemas
from panelkit.plans import analyses, dashboard, diagnostics


def _day(n: int) -> dt.date:
    return dt.date(2021, 1, n)


# iso_code, continent, location, date, population, total_cases, new_cases, total_deaths, new_deaths
PANEL = [
    ("JPN", "Asia", "Japan", _day(2), 2000, 50, 50, 1, 1),
    ("FRA", "Europe", "France", _day(5), 1100, 40, -3, 2, None),
    ("FRA", "Europe", "France", _day(1), 1000, 10, 10, 0, 0),
    ("FRA", "Europe", "France", _day(2), 1000, 30, 20, 1, 1),
    ("FRA", "Europe", "France", _day(2), 1000, 30, 20, 1, 1),
    ("AND", "Europe", "Andorra", _day(2), None, 5, 5, None, None),
    (None, None, "World", _day(2), 9000, 99, 99, 9, 9),
]


@pytest.fixture()
def cases(spark):
    return spark.createDataFrame(PANEL, schemas.DEATH_PANEL)


def _rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_drilldown_over_a_date_range(cases):
    assert _rows(dashboard.geo_drilldown(cases, start="2021-01-02", end="2021-01-04")) == _rows_of([
        ("country", "Asia", "Japan", "JPN", 2000, 50, 1, 2500.0, 50.0),
        ("country", "Europe", "Andorra", "AND", None, 5, None, None, None),
        ("country", "Europe", "France", "FRA", 1000, 40, 2, 4000.0, 200.0),
        ("continent", "Asia", None, None, 2000, 50, 1, 2500.0, 50.0),
        ("continent", "Europe", None, None, 1000, 45, 2, 4500.0, 200.0),
        ("world", None, None, None, 3000, 95, 3, 3166.67, 100.0),
    ])


def _rows_of(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def test_slicer_keeps_chosen_days_regions_and_metrics(cases):
    chosen = dashboard.slice_metrics(cases, start="2021-01-02", end=_day(5), regions=["Europe"], metrics=["new_deaths"])
    assert _rows(chosen) == _rows_of([
        ("Europe", "Andorra", _day(2), "new_deaths", None),
        ("Europe", "France", _day(2), "new_deaths", 1),
        ("Europe", "France", _day(2), "new_deaths", 1),
        ("Europe", "France", _day(5), "new_deaths", None),
    ])
    assert dashboard.slice_metrics(cases, regions=[]).count() == 0
    with pytest.raises(ValueError, match="unknown metrics"):
        dashboard.slice_metrics(cases, metrics=["population"])


def test_diagnostics_by_hand(cases):
    assert _rows(diagnostics.reporting_gaps(cases)) == [("France", _day(2), _day(5), 2)]
    assert _rows(diagnostics.duplicate_key_report(cases)) == [("France", _day(2), 2, 1, False)]
    assert _rows(diagnostics.population_changes(cases)) == [
        ("France", 1000, _day(1), _day(2), 3), ("France", 1100, _day(5), _day(5), 1),
    ]
    assert _rows(diagnostics.negative_flow_report(cases)) == [("France", _day(5), -3, None, 40)]


def test_row_order(cases):
    records = [(r["location"], r["date"].day) for r in analyses.country_records(cases).collect()]
    assert records == [("Japan", 2), ("Andorra", 2), ("France", 1), ("France", 2), ("France", 2), ("France", 5)]
    overview = [(r["location"], r["record_date"].day) for r in analyses.case_overview(cases).collect()]
    assert overview == [("Andorra", 2), ("France", 1), ("France", 2), ("France", 2), ("France", 5), ("Japan", 2), ("World", 2)]
    daily = [tuple(r) for r in analyses.global_daily_fatality(cases).collect()]
    assert daily == [(_day(1), 10, 0, 0.0), (_day(2), 95, 3, 3.16), (_day(5), -3, None, None)]
