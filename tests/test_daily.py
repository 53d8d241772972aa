"""Landed CSV files, the views over silver and the whole daily run.

The small files and rows are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import glob
import io
import os

import pytest

from panelkit import jobs, schemas
from panelkit.plans import analyses, daily, silver
from panelkit.sources.landed import add_landed_files, landed_rows, refused_lines
from panelkit.streaming import ingest

COLUMNS = schemas.CASE_FEED_COLUMNS
HEADER = ",".join(COLUMNS)
NOON = dt.datetime(2021, 2, 1, 12)


def _line(day: int, cases: str, place: str = "France") -> str:
    return f'FRA,Europe,{place},2021-01-{day:02d},"67,000,000",{cases},5,1,0'


# Files of one moment, one path and even one content are still files of their own.
FILES = [
    (1, "day.csv", NOON, "\n".join([HEADER, _line(1, "10"), "", _line(2, "20"), "FRA,Europe,France", _line(3, "30") + ",x"])),
    (2, "day.csv", NOON, "﻿" + HEADER.upper() + "\r\n" + _line(2, '"1,210"', '" ""France"" "') + "\r\n"),
    (3, "day.csv", NOON, HEADER + "\n" + _line(2, "21") + "\n"),
    (4, "day.csv", NOON, HEADER + "\n" + _line(2, "21") + "\n"),
    (5, "empty.csv", NOON, ""),
    (6, "header.csv", NOON, HEADER),
    (7, "swapped.csv", NOON, HEADER.replace("iso_code,continent", "continent,iso_code") + "\n" + _line(9, "9")),
]


def _sorted(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_lines_are_accepted_or_set_aside(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bronze")
    add_landed_files(spark.createDataFrame(FILES, schemas.LANDED_FILES), COLUMNS, path)
    rows = sorted((r["batch_id"], r["line_no"], r["location"], r["total_cases"], r["new_deaths"]) for r in landed_rows(spark, COLUMNS, path).collect())
    assert rows == [
        (1, 2, "France", "10", "0"), (1, 4, "France", "20", "0"), (2, 2, ' "France" ', "1,210", "0"),
        (3, 2, "France", "21", "0"), (4, 2, "France", "21", "0"),
    ]
    refused = sorted((r["batch_id"], r["line_no"], r["reason"]) for r in refused_lines(spark, COLUMNS, path).collect())
    assert refused == [(1, 5, "bad_fields"), (1, 6, "bad_fields"), (5, 1, "empty_file"), (7, 1, "bad_header")]


def test_landed_files_match_a_plain_reader(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    want = []
    for file in spark.read.parquet(f"{data_dir}/case_feed_csv.parquet").collect():
        lines = file["content"].removeprefix("﻿").split("\n")
        if lines[0].rstrip("\r").lower() != HEADER:
            continue
        for number, line in enumerate(lines[1:], start=2):
            fields = next(csv.reader(io.StringIO(line.rstrip("\r"))), [])
            if len(fields) == len(COLUMNS):
                want.append((file["source_file"], number, file["file_id"], file["arrived_at"], *(f or None for f in fields)))
    assert _sorted(jobs.load_csv_bronze(spark, data_dir, scratch_dir)) == sorted(want, key=repr)


def test_stream_takes_each_file_once(spark, scratch_dir):
    """A file at a time, out of order, stopped between files, then all again without the recorded progress."""
    landing, path = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "bronze")

    def run(checkpoint: str) -> None:
        stream = ingest.read_delivery_stream(
            spark, landing, schemas.LANDED_FILES, options={"recursiveFileLookup": "true"}, max_files_per_trigger=1
        )
        ingest.ingest_landed_files(stream, COLUMNS, path, os.path.join(scratch_dir, checkpoint))

    for name, files in (("b", FILES[3:]), ("a", FILES[:4])):
        spark.createDataFrame(files, schemas.LANDED_FILES).coalesce(1).write.parquet(f"{landing}/{name}")
        run("first")
    run("second")
    # What a write that broke off left behind: rows whose load is in no list of files.
    spark.read.parquet(path).drop("load").limit(3).write.parquet(f"{path}/load=broken")
    add_landed_files(spark.createDataFrame(FILES, schemas.LANDED_FILES), COLUMNS, os.path.join(scratch_dir, "whole"))
    assert _sorted(landed_rows(spark, COLUMNS, path)) == _sorted(landed_rows(spark, COLUMNS, os.path.join(scratch_dir, "whole")))


def test_silver_views_equal_the_analyses_in_a_later_session(spark, data_root, scratch_dir):
    report = {r["view"]: r for r in jobs.publish_silver_views(spark, os.path.join(data_root, "odd"), scratch_dir).collect()}
    lake = silver.Lake(scratch_dir)
    panels = silver.case_silver(spark, lake), silver.vaccination_silver(spark, lake)
    later = spark.newSession()
    for name, plan in {
        "view_vaccination_status": analyses.vaccination_status,
        "view_doses_vs_case_trend": analyses.doses_vs_case_trend,
        "view_half_dosed_mortality": analyses.half_dosed_mortality,
        "view_peak_death_outcomes": analyses.peak_death_outcomes,
    }.items():
        want = plan(*panels)
        view = later.table(name)
        assert view.columns == want.columns
        assert _sorted(view) == _sorted(want)
        assert report[name]["rows"] == want.count() > 0


VACCINATIONS = [
    (f"v/{batch}.csv", line, batch, dt.datetime(2021, 3, batch), "France", "FRA", f"2021-01-{day:02d}", total, "9", "1", "2", "1.5")
    for batch, line, day, total in [(1, 2, 1, "100"), (1, 3, 2, "200"), (2, 2, 2, "250"), (2, 3, 8, "n/a"), (3, 2, 9, "400")]
]


@pytest.fixture()
def aliases(spark):
    return spark.createDataFrame([("FRANCE", "France", "FRA")], schemas.LOCATION_ALIASES)


def test_daily_runs_over_parts_equal_one_run(spark, aliases, scratch_dir):
    def run(lake, files, doses):
        daily.run_daily_load(
            spark, spark.createDataFrame(files, schemas.LANDED_FILES), spark.createDataFrame(doses, schemas.VACCINATION_FEED), aliases, lake
        )
        return [
            _sorted(df) for df in (
                daily.silver_side_by_side(spark, lake),
                silver.audit_table(spark, lake.case_silver),
                silver.audit_table(spark, lake.vaccination_silver),
            )
        ]

    whole = run(silver.Lake(f"{scratch_dir}/whole"), FILES, VACCINATIONS)
    parts = silver.Lake(f"{scratch_dir}/parts")
    run(parts, FILES[2:], VACCINATIONS[2:])
    run(parts, FILES[:3], VACCINATIONS[:2])
    assert run(parts, FILES, VACCINATIONS) == whole
    both = [(r[1].day, r[5], r[9], r[14], r[15]) for r in whole[0] if r[0] == "France"]
    assert both == [(1, 10, 100, 1, 1), (2, 21, 250, 4, 2), (9, None, 400, None, 3)]
    assert spark.table("view_vaccination_status").count() == 2


def test_daily_run_starts_with_empty_tables(spark, aliases, scratch_dir):
    """Nothing, then cases only, then doses too: the views exist from the first day and fill up."""
    lake = silver.Lake(scratch_dir)
    rows = []
    for files, doses in (([], []), (FILES, []), (FILES, VACCINATIONS)):
        daily.run_daily_load(
            spark, spark.createDataFrame(files, schemas.LANDED_FILES), spark.createDataFrame(doses, schemas.VACCINATION_FEED), aliases, lake
        )
        views = ("view_vaccination_status", "view_doses_vs_case_trend", "view_half_dosed_mortality", "view_peak_death_outcomes")
        rows.append((daily.silver_side_by_side(spark, lake).count(), *[spark.table(view).count() for view in views]))
    assert rows == [(0, 0, 0, 0, 0), (3, 0, 0, 0, 0), (4, 2, 0, 0, 1)]


def test_daily_run_without_new_files_reads_no_bronze_rows(spark, aliases, scratch_dir):
    lake = silver.Lake(scratch_dir)
    deliveries = spark.createDataFrame(FILES, schemas.LANDED_FILES), spark.createDataFrame(VACCINATIONS, schemas.VACCINATION_FEED)
    daily.run_daily_load(spark, *deliveries, aliases, lake)
    want = _sorted(daily.silver_side_by_side(spark, lake))
    for table in (lake.landed_cases, lake.vaccination_bronze):
        for file in glob.glob(f"{table}/load=*/*.parquet"):
            os.truncate(file, 0)  # any read of the rows would fail
    daily.run_daily_load(spark, *deliveries, aliases, lake)
    assert _sorted(daily.silver_side_by_side(spark, lake)) == want


def test_daily_run_makes_up_for_a_failed_one(spark, aliases, scratch_dir, monkeypatch):
    lake = silver.Lake(scratch_dir)
    files, doses = spark.createDataFrame(FILES, schemas.LANDED_FILES), spark.createDataFrame(VACCINATIONS, schemas.VACCINATION_FEED)

    def fail(*args):
        raise RuntimeError("made-up failure")

    with monkeypatch.context() as broken:
        broken.setattr(silver, "finish_load", fail)
        with pytest.raises(RuntimeError, match="made-up failure"):
            daily.run_daily_load(spark, files, doses, aliases, lake)
    daily.run_daily_load(spark, files, doses, aliases, lake)
    assert daily.silver_side_by_side(spark, lake).where("location = 'France'").count() == 3
