"""The batch load and the streams are repeatable: reruns, split loads and restarts
give the same tables as one load of everything.

The feed rows are made up for the tests.  They carry the awkward cases of real
deliveries: a revision of a day in a later batch, identical repeated lines,
thousands commas, a blank location, a date in no accepted layout and a count
that is not a number.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from panelkit import jobs, schemas
from panelkit.plans import silver
from panelkit.sources import bronze, tables
from panelkit.sources.bronze import stored_rows
from panelkit.streaming import ingest

T = dt.datetime


def _row(source, line, batch, arrived, location, date, cases="10", new="1", deaths="0", new_deaths="0"):
    return (source, line, batch, arrived, "FRA", "Europe", location, date, "1,000", cases, new, deaths, new_deaths)


FEED_ROWS = [
    _row("d/2021-01-30.csv", 1, 1, T(2021, 1, 30, 2), "France", "2021-01-29", "10", "10"),
    _row("d/2021-01-30.csv", 2, 1, T(2021, 1, 30, 2), " france ", "2021-01-28"),
    _row("d/2021-01-30.csv", 3, 1, T(2021, 1, 30, 2), "", "2021-01-29"),
    _row("d/2021-01-30.csv", 3, 1, T(2021, 1, 30, 2), "", "2021-01-29"),
    _row("d/2021-01-31.csv", 1, 2, T(2021, 1, 31, 23, 59), "France", "2021-01-29", "1,210", "1,200"),
    _row("d/2021-01-31.csv", 2, 2, T(2021, 2, 1, 0, 1), "France", "30/01/2021"),
    _row("d/2021-02-01.csv", 1, 3, T(2021, 2, 1, 2), "France", "1/31/2021", "n/a"),
    _row("d/2021-02-01.csv", 2, 3, T(2021, 2, 1, 2), "France", "2021/01/31", "12.0", "2"),
    _row("d/2021-02-01.csv", 2, 3, T(2021, 2, 1, 2), "France", "2021/01/31", "12.0", "2"),
]
ALIASES = [("FRANCE", "France", "FRA")]


@pytest.fixture()
def feed(spark):
    return spark.createDataFrame(FEED_ROWS, schemas.CASE_FEED)


@pytest.fixture()
def aliases(spark):
    return spark.createDataFrame(ALIASES, schemas.LOCATION_ALIASES)


def _tables(spark, lake: silver.Lake) -> dict[str, list[tuple]]:
    return {
        "silver": sorted(tuple(r) for r in silver.case_silver(spark, lake).collect()),
        "rejects": sorted(tuple(r) for r in silver.rejects_table(spark, lake.case_silver).collect()),
        "audit": sorted(tuple(r) for r in silver.audit_table(spark, lake.case_silver).collect()),
    }


def test_one_load_cleans_quarantines_and_audits(spark, feed, aliases, scratch_dir):
    lake = silver.Lake(os.path.join(scratch_dir, "lake"))
    silver.load_case_batches(spark, feed, aliases, lake)
    got = _tables(spark, lake)
    # Newest version per day wins, the later batch's revision of the 29th included.
    assert [(r[2], r[3], r[5], r[9]) for r in got["silver"]] == [
        ("France", dt.date(2021, 1, 28), 10, 1),
        ("France", dt.date(2021, 1, 29), 1210, 2),
        ("France", dt.date(2021, 1, 31), 12, 3),
    ]
    assert sorted((r[1], r[2], r[5]) for r in got["rejects"]) == [
        (1, 3, "bad_number"), (2, 2, "bad_date"), (3, 1, "bad_location"), (3, 1, "bad_location"),
    ]
    assert [(r[0], r[2], r[3], r[4], r[5]) for r in got["audit"]] == [
        (1, 4, 2, 1, "partial"), (2, 2, 1, 1, "partial"), (3, 3, 1, 1, "partial"),
    ]


def test_only_quarantined_rows_keep_the_delivered_texts(spark, feed, scratch_dir):
    """Also for a row without location or date, and with an alias that names no location."""
    lake = silver.Lake(os.path.join(scratch_dir, "lake"))
    odd = [_row("d/2021-02-02.csv", 1, 4, T(2021, 2, 2, 2), None, None), _row("d/2021-02-02.csv", 2, 4, T(2021, 2, 2, 2), "Atlantis", "2021-02-01")]
    aliases = spark.createDataFrame([*ALIASES, ("atlantis", None, None)], schemas.LOCATION_ALIASES)
    silver.load_case_batches(spark, feed.unionByName(spark.createDataFrame(odd, schemas.CASE_FEED)), aliases, lake)
    rejects = silver.rejects_table(spark, lake.case_silver).where("batch_id > 1").orderBy("batch_id")
    assert [(r["location"], r["date"], r["reason"]) for r in rejects.collect()] == [
        ("France", "30/01/2021", "bad_date"), ("France", "1/31/2021", "bad_number"), (None, None, "bad_location"),
    ]
    accepted = spark.read.schema(schemas.CASE_CLEANED).parquet(f"{lake.case_silver}/rows").where("reason IS NULL")
    assert accepted.count() == 6
    assert accepted.where("raw_location IS NOT NULL OR raw_date IS NOT NULL").isEmpty()


def test_split_loads_and_reruns_equal_one_load(spark, feed, aliases, scratch_dir):
    whole = silver.Lake(os.path.join(scratch_dir, "whole"))
    silver.load_case_batches(spark, feed, aliases, whole)

    split = silver.Lake(os.path.join(scratch_dir, "split"))
    first, second = feed.where("batch_id <= 2"), feed.where("batch_id > 2")
    silver.load_case_batches(spark, second, aliases, split)
    silver.load_case_batches(spark, first, aliases, split)
    silver.load_case_batches(spark, first, aliases, split)
    silver.load_case_batches(spark, feed, aliases, split)

    assert _tables(spark, split) == _tables(spark, whole)


def _deliver(spark, folder: str, rows) -> None:
    spark.createDataFrame(rows, schemas.CASE_FEED).coalesce(1).write.mode("overwrite").parquet(folder)


def test_ingest_restart_and_replay_neither_lose_nor_add_rows(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    lake = silver.Lake(os.path.join(scratch_dir, "lake"))
    checkpoint = lake.checkpoint("bronze")

    def run():
        stream = ingest.read_delivery_stream(spark, landing, schemas.CASE_FEED, options={"recursiveFileLookup": "true"})
        ingest.ingest_to_bronze(stream, lake.case_bronze, checkpoint)

    _deliver(spark, os.path.join(landing, "day1"), FEED_ROWS[:4])
    run()
    _deliver(spark, os.path.join(landing, "day2"), FEED_ROWS[4:])
    run()
    run()
    assert _bronze(spark, lake) == sorted(FEED_ROWS)
    # A file is known by its path: one with the same rows is another delivery.
    _deliver(spark, os.path.join(landing, "day1-again"), FEED_ROWS[:4])
    run()
    assert _bronze(spark, lake) == sorted(FEED_ROWS + FEED_ROWS[:4])


def _bronze(spark, lake: silver.Lake) -> list[tuple]:
    return sorted(tuple(r) for r in stored_rows(spark, lake.case_bronze, schemas.CASE_FEED).collect())


def test_a_write_that_broke_off_is_made_up_for(spark, scratch_dir, monkeypatch):
    """The write stops after its rows and before its list of files; half of its rows get lost too."""
    landing, lake = os.path.join(scratch_dir, "landing"), silver.Lake(os.path.join(scratch_dir, "lake"))
    for part, rows in enumerate((FEED_ROWS[:4], FEED_ROWS[4:], FEED_ROWS[:1], FEED_ROWS[:1])):
        _deliver(spark, os.path.join(landing, str(part)), rows)

    def run():
        stream = ingest.read_delivery_stream(spark, landing, schemas.CASE_FEED, options={"recursiveFileLookup": "true"})
        ingest.ingest_to_bronze(stream, lake.case_bronze, lake.checkpoint("bronze"))

    def stop(*args):
        raise RuntimeError("made-up failure")

    with monkeypatch.context() as broken:
        broken.setattr(bronze, "read_if_present", lambda spark, path, schema: stop() if "load=" in path else None)
        with pytest.raises(Exception, match="made-up failure"):
            run()
    written = sorted(glob.glob(f"{lake.case_bronze}/load=*/*.parquet"))
    assert written and _bronze(spark, lake) == []
    os.truncate(written[0], 0)
    run()
    assert _bronze(spark, lake) == sorted(FEED_ROWS + FEED_ROWS[:1] * 2)


def test_readers_see_the_table_before_or_after_a_load(spark, feed, aliases, scratch_dir, monkeypatch):
    monkeypatch.setattr(silver, "_remove_replaced", lambda *args: None)
    lake = silver.Lake(scratch_dir)
    silver.load_case_batches(spark, feed.where("batch_id = 1"), aliases, lake)
    before = silver.case_silver(spark, lake)
    want = sorted(tuple(r) for r in before.collect())
    silver.load_case_batches(spark, feed.where("batch_id > 1"), aliases, lake)
    assert sorted(tuple(r) for r in before.collect()) == want
    # A load whose lines are missing, as while it runs or after it broke off, changes nothing.
    now = _tables(spark, lake)
    lines = set(glob.glob(f"{lake.case_silver}/loads/*.parquet"))
    silver.load_case_batches(spark, feed.where("batch_id = 1").withColumn("total_cases", F.lit("7")), aliases, lake)
    assert _tables(spark, lake) != now
    for added in set(glob.glob(f"{lake.case_silver}/loads/*.parquet")) - lines:
        os.rename(added, os.path.join(scratch_dir, "unfinished"))
    assert _tables(spark, lake) == now


def test_reloads_take_the_space_of_a_few(spark, feed, aliases, scratch_dir):
    lake = silver.Lake(scratch_dir)
    silver.load_case_batches(spark, feed, aliases, lake)
    want = _tables(spark, lake)
    for _ in range(6):
        silver.load_case_batches(spark, feed.where("batch_id = 3"), aliases, lake)
    assert _tables(spark, lake) == want
    assert len(glob.glob(f"{lake.case_silver}/rows/load=*")) == 3  # the first, and the last two of batch 3


def test_what_a_withdrawal_replaces_stays_for_its_report(spark, feed, aliases, scratch_dir):
    """The withdrawn batch was loaded three loads ago, and its load holds nothing else."""
    lake = silver.Lake(scratch_dir)
    for batch in (2, 1, 3):
        silver.load_case_batches(spark, feed.where(f"batch_id = {batch}"), aliases, lake)
    gone = silver.withdraw_case_batches(spark, spark.createDataFrame([(2,)], "batch_id long"), lake)
    assert [(r["date"].day, r["restored_batch"]) for r in gone.collect()] == [(29, 1)]
    before = silver.case_silver(spark, lake)
    want = sorted(tuple(r) for r in before.collect())
    silver.load_case_batches(spark, feed, aliases, lake)
    assert sorted(tuple(r) for r in before.collect()) == want


def test_a_withdrawal_reports_from_the_months_of_its_batches(spark, feed, aliases, scratch_dir):
    """Batch 4 is the only one of December; a batch named twice, one never delivered and one without a number change nothing."""
    lake = silver.Lake(scratch_dir)
    december = [_row("d/2020-12-31.csv", 1, 4, T(2021, 2, 2, 2), "France", "2020-12-30")]
    silver.load_case_batches(spark, feed.unionByName(spark.createDataFrame(december, schemas.CASE_FEED)), aliases, lake)
    for batches, month, day in (([2, 2, 99, None], "2021-01", (29, "restored")), ([4], "2020-12", (30, "removed"))):
        gone = silver.withdraw_case_batches(spark, spark.createDataFrame([(b,) for b in batches], "batch_id long"), lake)
        assert [(r["date"].day, r["action"]) for r in gone.collect()] == [day]
        read = {file.split("month=")[1].split("/")[0] for file in gone.inputFiles() if "/latest/" in file}
        assert read == {month}
    assert silver.withdraw_case_batches(spark, spark.createDataFrame([(99,)], "batch_id long"), lake).isEmpty()


def test_unused_folders_can_be_removed(spark, feed, aliases, scratch_dir, monkeypatch):
    """Loads of other runs, which this one doesn't remove by itself."""
    lake = silver.Lake(scratch_dir)
    monkeypatch.setattr(silver, "_remove_replaced", lambda *args: None)
    silver.load_case_batches(spark, feed, aliases, lake)
    assert silver.unused_folders(spark, lake.case_silver) == []
    for _ in range(2):
        silver.load_case_batches(spark, feed, aliases, lake)
    want = _tables(spark, lake)
    unused = silver.unused_folders(spark, lake.case_silver)
    assert len(unused) == 4
    for folder in unused:
        os.rename(folder.removeprefix("file:"), os.path.join(scratch_dir, f"moved-{unused.index(folder)}"))
    assert _tables(spark, lake) == want


def test_withdrawn_batches_leave_silver_until_loaded_again(spark, feed, aliases, scratch_dir):
    lake = silver.Lake(os.path.join(scratch_dir, "lake"))
    silver.load_case_batches(spark, feed, aliases, lake)
    whole = _tables(spark, lake)["silver"]
    batches = spark.createDataFrame([(2,), (3,)], "batch_id long")
    gone = sorted((r["date"].day, r["action"], r["withdrawn_batch"], r["restored_batch"], r["total_cases"])
                  for r in silver.withdraw_case_batches(spark, batches, lake).collect())
    assert gone == [(29, "restored", 2, 1, 10), (31, "removed", 3, None, None)]
    assert silver.withdraw_case_batches(spark, batches, lake).count() == 0
    others = silver.Lake(os.path.join(scratch_dir, "others"))
    silver.load_case_batches(spark, feed.where("batch_id = 1"), aliases, others)
    assert _tables(spark, lake)["silver"] == _tables(spark, others)["silver"]
    assert {r[0]: r[5] for r in _tables(spark, lake)["audit"]} == {1: "partial", 2: "withdrawn", 3: "withdrawn"}
    # One by one, with a load between, it is the same; loaded again, they are back.
    one_by_one = silver.Lake(os.path.join(scratch_dir, "one_by_one"))
    silver.load_case_batches(spark, feed, aliases, one_by_one)
    silver.withdraw_case_batches(spark, batches.where("batch_id = 3"), one_by_one)
    silver.load_case_batches(spark, feed.where("batch_id = 1"), aliases, one_by_one)
    silver.withdraw_case_batches(spark, batches.where("batch_id = 2"), one_by_one)
    assert _tables(spark, one_by_one)["silver"] == _tables(spark, lake)["silver"]
    silver.load_case_batches(spark, feed.where("batch_id > 1"), aliases, lake)
    assert _tables(spark, lake)["silver"] == whole


def test_a_batch_may_come_in_parts(spark, aliases, scratch_dir):
    """Files cut across batches and repeated lines, one file at a time, then all again with a new checkpoint."""
    landing = os.path.join(scratch_dir, "landing")
    for part, rows in enumerate((FEED_ROWS[:3], FEED_ROWS[3:5], FEED_ROWS[5:8], FEED_ROWS[8:])):
        _deliver(spark, os.path.join(landing, str(part)), rows)
    lake = silver.Lake(os.path.join(scratch_dir, "lake"))
    for run in ("first", "again"):
        stream = ingest.read_delivery_stream(
            spark, landing, schemas.CASE_FEED, options={"recursiveFileLookup": "true"}, max_files_per_trigger=1
        )
        ingest.upsert_case_silver(stream, aliases, lake, lake.checkpoint(run))
    assert _bronze(spark, lake) == sorted(FEED_ROWS)
    whole = silver.Lake(os.path.join(scratch_dir, "whole"))
    silver.load_case_batches(spark, spark.createDataFrame(FEED_ROWS, schemas.CASE_FEED), aliases, whole)
    assert _tables(spark, lake) == _tables(spark, whole)


def test_audit_follows_later_loads(spark, feed, aliases, scratch_dir):
    """Batches loaded one by one, oldest first, are audited like one load of all."""
    whole, single = (silver.Lake(os.path.join(scratch_dir, name)) for name in ("whole", "single"))
    silver.load_case_batches(spark, feed, aliases, whole)
    for batch in (1, 2, 3):
        silver.load_case_batches(spark, feed.where(f"batch_id = {batch}"), aliases, single)
    assert _tables(spark, single) == _tables(spark, whole)


def test_streaming_upsert_equals_batch_load(spark, aliases, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    streamed = silver.Lake(os.path.join(scratch_dir, "streamed"))
    batch = silver.Lake(os.path.join(scratch_dir, "batch"))

    def run():
        stream = ingest.read_delivery_stream(spark, landing, schemas.CASE_FEED, options={"recursiveFileLookup": "true"})
        ingest.upsert_case_silver(stream, aliases, streamed, streamed.checkpoint("silver"))

    # The later delivery arrives first: the newest batch must still win.
    _deliver(spark, os.path.join(landing, "late"), FEED_ROWS[4:])
    run()
    _deliver(spark, os.path.join(landing, "early"), FEED_ROWS[:4])
    run()

    silver.load_case_batches(spark, spark.createDataFrame(FEED_ROWS, schemas.CASE_FEED), aliases, batch)
    got = sorted(tuple(r) for r in silver.case_silver(spark, streamed).collect())
    want = sorted(tuple(r) for r in silver.case_silver(spark, batch).collect())
    assert got == want
    got_rejects = sorted(tuple(r) for r in silver.rejects_table(spark, streamed.case_silver).collect())
    want_rejects = sorted(tuple(r) for r in silver.rejects_table(spark, batch.case_silver).collect())
    assert got_rejects == want_rejects
    got_audit = sorted(tuple(r) for r in silver.audit_table(spark, streamed.case_silver).collect())
    want_audit = sorted(tuple(r) for r in silver.audit_table(spark, batch.case_silver).collect())
    assert got_audit == want_audit


def _vac_row(batch, line, location, date, total="1,000", per_hundred="1.5"):
    return (f"v/{batch}.csv", line, batch, T(2021, 3, batch, 2), location, "FRA", date, total, "900", "100", "10", per_hundred)


VACCINATION_ROWS = [
    _vac_row(1, 1, "France", "2021-03-01"),
    _vac_row(1, 2, "France", "2021-03-02", per_hundred=" 2. "),
    _vac_row(1, 3, "France", "2021-03-03", per_hundred="n/a"),
    _vac_row(2, 1, "France", "2021-03-02", total="1,100", per_hundred=".5"),
    _vac_row(2, 2, "France", "2021-03-04", total="1e3"),
    _vac_row(2, 3, "France", "2021-03-05", per_hundred=""),
]


def test_vaccination_load_checks_coverage_text(spark, aliases, scratch_dir):
    feed = spark.createDataFrame(VACCINATION_ROWS, schemas.VACCINATION_FEED)
    lake = silver.Lake(os.path.join(scratch_dir, "lake"))
    silver.load_vaccination_batches(spark, feed, aliases, lake)
    rejects = sorted((r["batch_id"], r["line_no"], r["reason"]) for r in
                     silver.rejects_table(spark, lake.vaccination_silver).collect())
    assert rejects == [(1, 3, "bad_number"), (2, 2, "bad_number")]
    rows = sorted((r["date"], r["total_vaccinations"], r["people_vaccinated_per_hundred"], r["batch_id"])
                  for r in silver.vaccination_silver(spark, lake).collect())
    assert rows == [
        (dt.date(2021, 3, 1), 1000, 1.5, 1),
        (dt.date(2021, 3, 2), 1100, 0.5, 2),
        (dt.date(2021, 3, 5), 1000, None, 2),
    ]
    audit = sorted((r["batch_id"], r["rows_in"], r["rows_rejected"], r["rows_kept"], r["status"])
                   for r in silver.audit_table(spark, lake.vaccination_silver).collect())
    assert audit == [(1, 3, 1, 1, "partial"), (2, 3, 1, 2, "partial")]


def test_failed_load_is_audited_and_reraised(spark, feed, aliases, scratch_dir):
    lake = silver.Lake(os.path.join(scratch_dir, "lake"))
    # A made-up failure while the rows are cleaned.
    broken = aliases.withColumn("location", F.raise_error(F.lit("made-up failure")))
    with pytest.raises(Exception, match="made-up failure"):
        silver.load_case_batches(spark, feed, broken, lake)
    audit = sorted((r["batch_id"], r["rows_in"], r["rows_kept"], r["status"])
                   for r in silver.audit_table(spark, lake.case_silver).collect())
    assert audit == [(1, 4, 0, "failed"), (2, 2, 0, "failed"), (3, 3, 0, "failed")]

    # The next successful load of the same batches replaces the failure rows.
    silver.load_case_batches(spark, feed, aliases, lake)
    statuses = sorted(r["status"] for r in silver.audit_table(spark, lake.case_silver).collect())
    assert statuses == ["partial", "partial", "partial"]


def test_corrected_batch_replaces_its_rejects(spark, feed, aliases, scratch_dir):
    lake = silver.Lake(os.path.join(scratch_dir, "lake"))
    silver.load_case_batches(spark, feed, aliases, lake)
    # Batch 3 delivered again, corrected: its bad count is now a number.
    corrected = [r if not (r[2] == 3 and r[1] == 1) else r[:9] + ("11",) + r[10:] for r in FEED_ROWS if r[2] == 3]
    silver.load_case_batches(spark, spark.createDataFrame(corrected, schemas.CASE_FEED), aliases, lake)
    rejects = sorted((r["batch_id"], r["line_no"], r["reason"]) for r in
                     silver.rejects_table(spark, lake.case_silver).collect())
    assert rejects == [(1, 3, "bad_location"), (1, 3, "bad_location"), (2, 2, "bad_date")]
    audit = {r["batch_id"]: (r["rows_rejected"], r["status"]) for r in silver.audit_table(spark, lake.case_silver).collect()}
    assert audit[3] == (0, "ok")


def test_corrected_batch_equals_a_fresh_build(spark, feed, aliases, scratch_dir):
    """A correction lowers a count, drops the only row of a month and makes another row invalid."""
    extra = [
        _row("d/2021-02-01.csv", 3, 3, T(2021, 2, 1, 2), "France", "2020-12-31"),
        _row("d/2021-02-01.csv", 4, 3, T(2021, 2, 1, 2), "France", "2021-01-28", "77"),
    ]
    corrected = [
        _row("d/2021-02-01.csv", 2, 3, T(2021, 2, 1, 2), "France", "2021/01/31", "5", "2"),
        _row("d/2021-02-01.csv", 4, 3, T(2021, 2, 1, 2), "France", "2021-01-28", "n/a"),
    ]
    mended, fresh = (silver.Lake(os.path.join(scratch_dir, name)) for name in ("mended", "fresh"))
    silver.load_case_batches(spark, spark.createDataFrame(FEED_ROWS + extra, schemas.CASE_FEED), aliases, mended)
    silver.load_case_batches(spark, spark.createDataFrame(corrected, schemas.CASE_FEED), aliases, mended)
    others = [r for r in FEED_ROWS if r[2] != 3]
    silver.load_case_batches(spark, spark.createDataFrame(others + corrected, schemas.CASE_FEED), aliases, fresh)
    assert _tables(spark, mended) == _tables(spark, fresh)
    assert [(r[3].day, r[5]) for r in _tables(spark, mended)["silver"]] == [(28, 10), (29, 1210), (31, 5)]


def test_roll_back_of_the_last_delivery_by_default(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    got = jobs.roll_back_delivery(spark, data_dir, lake_dir=scratch_dir).collect()
    feed = tables.case_feed(spark, data_dir)
    last = feed.agg(F.max(F.to_date("arrived_at"))).first()[0]
    gone = feed.where(F.to_date("arrived_at") == last).select("batch_id").distinct()
    aliases = tables.location_aliases(spark, data_dir)
    before, after = (silver.latest_case_rows(rows, aliases) for rows in (feed, feed.join(gone, "batch_id", "left_anti")))
    after = {(r["location"], r["date"]): r["batch_id"] for r in after.collect()}
    lost = before.join(gone, "batch_id", "left_semi").collect()
    assert lost and sorted((r["location"], r["date"], r["withdrawn_batch"], r["restored_batch"]) for r in got) == sorted(
        (r["location"], r["date"], r["batch_id"], after.get((r["location"], r["date"]))) for r in lost
    )
