"""The nowcast against a plain recount of what was known on each day."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from panelkit import jobs
from panelkit.plans import silver
from panelkit.sources import tables

HORIZON = 28


def _plain_nowcast(rows) -> dict:
    """``rows``: (location, date, arrival day, batch, line, counts) of the accepted deliveries, and today."""
    deliveries, today = rows
    places: dict = {}
    for place, day, *delivery in deliveries:
        places.setdefault(place, {}).setdefault(day, []).append(tuple(delivery))

    def known(versions, by):
        seen = [(batch, line, [(-1, 0) if c is None else (0, c) for c in counts], counts[2])
                for arrived, batch, line, counts in versions if arrived <= by]
        return max(seen)[3] if seen else None

    result = {}
    for place, days in places.items():
        old = {day: v for day, v in days.items() if (today - day).days >= HORIZON}

        def total(delay):
            return sum(known(v, day + dt.timedelta(delay)) or 0 for day, v in old.items())

        whole = total(HORIZON)
        for day, versions in days.items():
            age = (today - day).days
            if 0 <= age < HORIZON:
                part, now = total(age), known(versions, today)
                share = part / whole if part > 0 and whole > 0 else None
                result[place, day] = (age, now, share, now / share if share and now is not None else None)
    return result


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_nowcast_equals_a_plain_recount(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    feed, aliases = tables.case_feed(spark, data_dir), tables.location_aliases(spark, data_dir)
    counts = silver.defaults.CASE_COUNT_COLUMNS
    accepted = silver.flag_case_rows(feed, aliases, counts).where("reason is null").collect()
    deliveries = [
        (r["location"], r["report_date"], r["arrived_at"].date(), r["batch_id"], r["line_no"], tuple(r[c] for c in counts)) for r in accepted
    ]
    today = max(r["arrived_at"] for r in feed.select("arrived_at").collect()).date()
    want = _plain_nowcast((deliveries, today))
    got = {(r["location"], r["report_date"]): tuple(r)[2:] for r in jobs.nowcast_cases(spark, data_dir).collect()}
    assert got.keys() == want.keys() and got
    for key, row in want.items():
        assert got[key] == pytest.approx(row), key
