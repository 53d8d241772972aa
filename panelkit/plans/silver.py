"""The daily batch load: bronze delivery rows to clean silver tables.

A silver table is a folder of three parts:

- ``rows``: every delivered row, cleaned, under the load that brought it.  Rows that
  cannot be loaded lie apart, with the first failing rule and the delivered location and
  date text: they are the quarantine.
- ``latest``: per report month, the winning row of every (location, date): the greatest
  (batch_id, line_no).  A load rebuilds the months that its batches report on, or did
  in an earlier load, in a folder of its own and leaves the ones before it as they are.
- ``loads``: one line per batch of a load, with its counts and the months it rebuilt:
  the audit table.

The lines of a load are written last, as one file.  They alone make it count: they say which
load holds a batch's rows and a month's latest rows, so a reader sees the table as
it was before the load or after it, and a load that broke off is never read.  A batch
delivered again, corrected, replaces all that it brought before.  Loading the same
batches again, or in another order, gives the same table.  One load runs at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from panelkit import defaults, schemas
from panelkit.operators.quality import (
    deduplicate_latest,
    flag_case_rows,
    flag_vaccination_rows,
)
from panelkit.sources.bronze import held_files
from panelkit.sources.tables import read_if_present

_log = logging.getLogger(__name__)

CASE_SILVER_COLUMNS = [
    "iso_code", "continent", "location", "date", "population",
    "total_cases", "new_cases", "total_deaths", "new_deaths", "batch_id",
]
VACCINATION_SILVER_COLUMNS = [
    "location", "iso_code", "date", "total_vaccinations", "people_vaccinated",
    "people_fully_vaccinated", "new_vaccinations", "people_vaccinated_per_hundred", "batch_id",
]
REJECT_COLUMNS = ["source_file", "line_no", "batch_id", "location", "date", "reason"]
AUDIT_COLUMNS = ["batch_id", "source_file", "rows_in", "rows_rejected", "rows_kept", "status"]

# The folder, in place of a report month, of rows that cannot be loaded.
_QUARANTINE = "quarantine"
# Columns of the cleaned rows that silver doesn't have.
_WORKING_COLUMNS = ("source_file", "raw_location", "raw_date", "reason", "load")


@dataclass(frozen=True)
class Lake:
    """Folders of one deployment's tables under a shared root."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    @property
    def case_bronze(self) -> str:
        return self.path("bronze/cases")

    @property
    def vaccination_bronze(self) -> str:
        return self.path("bronze/vaccinations")

    @property
    def landed_cases(self) -> str:
        return self.path("bronze/landed_cases")

    @property
    def case_history(self) -> str:
        return self.path("history/cases")

    @property
    def case_silver(self) -> str:
        return self.path("silver/cases")

    @property
    def vaccination_silver(self) -> str:
        return self.path("silver/vaccinations")

    @property
    def case_rejects(self) -> str:
        return self.path("quarantine/cases")

    @property
    def vaccination_rejects(self) -> str:
        return self.path("quarantine/vaccinations")

    def checkpoint(self, name: str) -> str:
        return self.path(f"_checkpoints/{name}")


def accepted() -> Column:
    """True for rows that passed every cleansing rule."""
    return F.col("reason").isNull()


def case_candidates(flagged: DataFrame) -> DataFrame:
    """Flagged case rows in silver layout, typed, with delivery position and ``reason``."""
    return flagged.select(
        "iso_code", "continent", "location", F.col("report_date").alias("date"),
        *defaults.CASE_COUNT_COLUMNS, "batch_id", "line_no", "reason",
    )


def latest_accepted(candidates: DataFrame) -> DataFrame:
    """The newest accepted version of every (location, date), without ``reason``."""
    rows = deduplicate_latest(candidates, ["location", "date"], keep=accepted())
    return rows.select(*[c for c in candidates.columns if c != "reason"])


def latest_case_rows(feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """The newest accepted delivery of every (location, date), as silver rows."""
    flagged = flag_case_rows(feed, aliases, defaults.CASE_COUNT_COLUMNS)
    return latest_accepted(case_candidates(flagged))


def case_history(feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every version of a location's day, with the batches that brought and replaced it.

    A batch states a day once, by its last line for it (of repeated lines, the one
    with the largest counts).  A statement equal to the one before it is no new
    version.  The windows hold one row per batch that reports the day.
    """
    counts = defaults.CASE_COUNT_COLUMNS
    flagged = flag_case_rows(feed, aliases, counts).select("location", "report_date", "batch_id", "line_no", *counts, "reason")
    stated = deduplicate_latest(flagged, ["location", "report_date", "batch_id"], order=["line_no"], keep=accepted())
    day = Window.partitionBy("location", "report_date").orderBy("batch_id")
    state = F.struct(*counts)
    versions = stated.withColumn("_before", F.lag(state).over(day)).where(~F.col("_before").eqNullSafe(state))
    return versions.select(
        "location", "report_date",
        F.row_number().over(day).alias("version"),
        F.col("batch_id").alias("from_batch"),
        F.lead("batch_id").over(day).alias("to_batch"),
        *counts,
    )


def read_loads(spark: SparkSession, table: str) -> DataFrame:
    """The lines of all loads of a silver table."""
    loads = read_if_present(spark, f"{table}/loads", schemas.LOADS)
    return loads if loads is not None else spark.createDataFrame([], schemas.LOADS)


def newest_lines(loads: DataFrame) -> DataFrame:
    """The last line of every batch."""
    rest = [c for c in loads.columns if c not in ("batch_id", "load")]
    return deduplicate_latest(loads, ["batch_id"], order=["load"]).select("batch_id", "load", *rest)


def current_rows(spark: SparkSession, table: str, schema: StructType, loads: DataFrame) -> DataFrame:
    """The cleaned rows, quarantined ones included, of every batch's last finished load."""
    rows = read_if_present(spark, f"{table}/rows", schema)
    if rows is None:
        return spark.createDataFrame([], schema)
    current = newest_lines(loads.where("status != 'failed'")).where("status != 'withdrawn'")
    # A line per batch: small enough for every task, so the rows stay where they are.
    return rows.join(F.broadcast(current.select("batch_id", "load")), ["batch_id", "load"], "left_semi").select(*schema.names)


def add_cleaned_rows(flagged: DataFrame, schema: StructType, table: str, load: str) -> DataFrame:
    """Write one load's cleaned rows and return its lines: counts and report months of every batch."""
    month = F.when(accepted(), F.date_format("report_date", "yyyy-MM")).otherwise(_QUARANTINE)
    # Only the quarantine reports the delivered texts, so accepted rows move and are stored without them.
    delivered = {c: F.when(~accepted(), F.col(c)) for c in ("raw_location", "raw_date")}
    stored = StructType([f for f in schema if f.name != "load"])
    cleaned = flagged.withColumns({"date": F.col("report_date"), "month": month, **delivered}).select(*stored.names)
    # Rebalancing gives each task few months and splits a large month over many tasks.
    dealt = cleaned.hint("rebalance", "month").withColumn("load", F.lit(load))
    dealt.write.mode("append").partitionBy("load", "month").parquet(f"{table}/rows")
    added = read_if_present(cleaned.sparkSession, f"{table}/rows/load={load}", stored)
    if added is None:  # a load without rows makes no folder
        return cleaned.sparkSession.createDataFrame([], schemas.LOADS)
    rejected = F.count("reason")
    return added.groupBy("batch_id").agg(
        F.max("source_file").alias("source_file"),
        F.count(F.lit(1)).alias("rows_in"),
        rejected.alias("rows_rejected"),
        F.when(rejected == 0, "ok").otherwise("partial").alias("status"),
        F.collect_set(F.when(accepted(), F.col("month"))).alias("months"),
        F.lit(load).alias("load"),
    )


def latest_by_month(rows: DataFrame, months: list[str]) -> DataFrame:
    """The latest of the cleaned ``rows`` of ``months``, dealt by month, and a row without a location for every month.

    The month follows from the date, so the rows are compared without it.
    """
    # Of equal deliveries the largest counts win, so text comes last.
    columns = sorted((c for c in rows.columns if c not in (*_WORKING_COLUMNS, "month")), key=lambda c: rows.schema[c].dataType == StringType())
    latest = deduplicate_latest(rows.select(*columns), ["location", "date"]).withColumn("month", F.date_format("date", "yyyy-MM"))
    marks = rows.sparkSession.createDataFrame([(month,) for month in [*months, _QUARANTINE]], "month string")
    return latest.unionByName(marks, allowMissingColumns=True).hint("rebalance", "month")


def finish_load(spark: SparkSession, lines: DataFrame, schema: StructType, table: str, load: str) -> None:
    """Rebuild the months that the batches of ``lines`` report on, now or in an earlier load, then add the lines.

    The months are listed on the driver, so that only their folders are read; the
    calendar bounds their number.  Each rebuilt month also gets one row without a
    location, which readers leave out: a month that a correction has emptied needs a folder too.
    """
    loads = read_loads(spark, table)
    before = newest_lines(loads.where("status != 'failed'")).select("batch_id", F.col("months").alias("_before"))
    months = F.array_union("months", F.coalesce("_before", F.array().cast("array<string>")))
    lines = lines.join(before, "batch_id", "left").withColumn("months", months).select(*schemas.LOADS.names).persist()
    touched = [r["month"] for r in lines.select(F.explode("months").alias("month")).distinct().collect()]
    rows = current_rows(spark, table, schema, loads.unionByName(lines)).where(F.col("month").isin(touched))
    latest = latest_by_month(rows, touched).withColumn("load", F.lit(load))
    latest.write.mode("append").partitionBy("load", "month").parquet(f"{table}/latest")
    lines.repartition(1).write.mode("append").parquet(f"{table}/loads")
    lines.unpersist()


# The loads that this process has written and not removed, by table.
_own_loads: dict[str, list[str]] = {}


def _named_loads(loads: DataFrame) -> DataFrame:
    """The loads that hold some batch's rows or some month's latest rows."""
    finished = loads.where("status != 'failed'")
    return newest_lines(finished).select("load").union(month_loads(finished).select("load")).distinct()


def _remove_replaced(spark: SparkSession, table: str, load: str) -> None:
    """Remove those of this process's loads that neither this load nor the one before it left in use.

    So readers that began before this load was finished still find their rows.
    """
    own = _own_loads.setdefault(table, [])
    own.append(load)
    if len(own) < 3:
        return
    loads = read_loads(spark, table)
    named = _named_loads(loads).union(_named_loads(loads.where(F.col("load") < load))).where(F.col("load") >= own[0])
    kept = {r["load"] for r in named.distinct().collect()} | {load}
    for old in [name for name in own if name not in kept]:
        for part in ("rows", "latest"):
            folder = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/{part}/load={old}")
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        own.remove(old)


def unused_folders(spark: SparkSession, table: str) -> list[str]:
    """Folders of a silver table that no reader needs any more: replaced loads, and loads that broke off.

    Loads of earlier runs are never removed by the library.  Whoever keeps the storage can
    remove these folders while no load runs and no older reader is left.
    """
    needed = {r["load"] for r in _named_loads(read_loads(spark, table)).collect()}
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/{{rows,latest}}/load=*")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = [status.getPath().toString() for status in found]
    return sorted(folder for folder in folders if folder.rsplit("load=", 1)[1] not in needed)


def month_loads(loads: DataFrame) -> DataFrame:
    """The load that holds each month's latest rows: ``month`` and ``load``."""
    return loads.select(F.explode("months").alias("month"), "load").groupBy("month").agg(F.max("load").alias("load"))


def latest_folders(spark: SparkSession, table: str) -> dict[str, str]:
    """The folder of each month's latest rows, by month."""
    return {r["month"]: f"{table}/latest/load={r['load']}/month={r['month']}" for r in month_loads(read_loads(spark, table)).collect()}


def _read_folders(spark: SparkSession, folders: Iterable[str], schema: StructType) -> DataFrame:
    folders = list(folders)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders).where("location is not null")


def read_latest(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The latest rows of a silver table as it is now; later loads don't change what this returns."""
    return _read_folders(spark, latest_folders(spark, table).values(), schema)


def create_tables(spark: SparkSession, lake: Lake) -> None:
    """Create those silver tables that nothing was loaded into yet, without rows."""
    for table, schema in ((lake.case_silver, schemas.CASE_CLEANED), (lake.vaccination_silver, schemas.VACCINATION_CLEANED)):
        if read_if_present(spark, f"{table}/latest", schema) is None:
            finish_load(spark, spark.createDataFrame([], schemas.LOADS), schema, table, _next_load(spark, table))


def _next_load(spark: SparkSession, table: str) -> str:
    """A name that sorts after those of all loads so far."""
    last = read_loads(spark, table).agg(F.max("load")).first()[0]
    return f"{int(last.split('-')[0]) + 1 if last else 1:012d}-{uuid.uuid4().hex}"


def load_case_batches(spark: SparkSession, feed: DataFrame, aliases: DataFrame, lake: Lake) -> None:
    """Load delivered case rows into silver, quarantine and audit (one batch load).

    ``feed`` holds its batches whole: they replace what earlier loads of them brought.
    """
    flagged = flag_case_rows(feed, aliases, defaults.CASE_COUNT_COLUMNS)
    _load_batches(spark, feed, flagged, schemas.CASE_CLEANED, lake.case_silver)


def load_vaccination_batches(spark: SparkSession, feed: DataFrame, aliases: DataFrame, lake: Lake) -> None:
    """Load delivered vaccination rows into silver, quarantine and audit (one batch load)."""
    flagged = flag_vaccination_rows(feed, aliases, defaults.VACCINATION_COUNT_COLUMNS)
    _load_batches(spark, feed, flagged, schemas.VACCINATION_CLEANED, lake.vaccination_silver)


def _load_batches(spark: SparkSession, feed: DataFrame, flagged: DataFrame, schema: StructType, table: str) -> None:
    load = _next_load(spark, table)
    try:
        finish_load(spark, add_cleaned_rows(flagged, schema, table, load), schema, table, load)
    except Exception:
        _record_failure(feed, table, load)
        raise
    _remove_replaced(spark, table, load)


def _record_failure(feed: DataFrame, table: str, load: str) -> None:
    """Write ``failed`` lines for the batches of a load that raised.

    The load's own error is what the caller re-raises; if the feed itself
    cannot be read, no line can be written and that is logged instead.
    """
    nothing = {"rows_rejected": F.lit(None).cast("long"), "status": F.lit("failed"), "months": F.array().cast("array<string>")}
    lines = feed.groupBy("batch_id").agg(F.max("source_file").alias("source_file"), F.count(F.lit(1)).alias("rows_in"))
    try:
        lines.withColumns({**nothing, "load": F.lit(load)}).repartition(1).write.mode("append").parquet(f"{table}/loads")
    except Exception as err:
        _log.warning("could not record the failed load of %s: %s", table, err)


def unread_batches(spark: SparkSession, bronze: str, table: str) -> DataFrame | None:
    """The files of every batch of a bronze table that no finished load of the silver table has read whole.

    The lists of files and of loads say which those are: batches that a broken-off
    load left behind, and batches that got more rows.  No delivered row is read.
    """
    files = held_files(spark, bronze)
    finished = newest_lines(read_loads(spark, table).where("status != 'failed'")).select("batch_id", F.col("rows_in").alias("rows"))
    held = files.groupBy("batch_id").agg(F.sum("rows").alias("rows")).where("rows > 0")
    unread = files.join(held.join(finished, ["batch_id", "rows"], "left_anti"), "batch_id", "left_semi")
    return None if unread.isEmpty() else unread


def withdraw_case_batches(spark: SparkSession, batches: DataFrame, lake: Lake) -> DataFrame:
    """Take delivered batches (``batch_id``) back out of the silver case table.

    Returns the days whose silver row came from one of them, with what the other
    batches say instead.  Their lines in the audit table become ``withdrawn``, and later loads
    leave them out until they are loaded again.
    """
    table = lake.case_silver
    before = latest_folders(spark, table)
    load = _next_load(spark, table)
    lines = newest_lines(read_loads(spark, table).where("status != 'failed'"))
    lines = lines.join(batches.select("batch_id").distinct(), "batch_id", "left_semi").where("status != 'withdrawn'")
    lines = lines.withColumns({"status": F.lit("withdrawn"), "load": F.lit(load)})
    finish_load(spark, lines, schemas.CASE_CLEANED, table, load)
    _remove_replaced(spark, table, load)
    after = latest_folders(spark, table)
    # A withdrawal rebuilds every month that its batches report on; no other month has lost a row.
    rebuilt = [month for month in before if after[month] != before[month]]
    now = _read_folders(spark, [after[month] for month in rebuilt], schemas.CASE_SILVER).withColumnRenamed("batch_id", "restored_batch")
    lost = _read_folders(spark, [before[month] for month in rebuilt], schemas.CASE_SILVER)
    # A row per withdrawn batch, as in the list of loads: small enough for every task.
    lost = lost.join(F.broadcast(batches.select("batch_id").distinct()), "batch_id", "left_semi")
    return lost.select("location", "date", F.col("batch_id").alias("withdrawn_batch")).join(now, ["location", "date"], "left").select(
        "location", "date",
        F.when(F.col("restored_batch").isNull(), "removed").otherwise("restored").alias("action"),
        "withdrawn_batch", "restored_batch", *defaults.CASE_COUNT_COLUMNS,
    )


def case_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """The silver case table with its published columns."""
    return read_latest(spark, lake.case_silver, schemas.CASE_SILVER).select(*CASE_SILVER_COLUMNS)


def vaccination_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """The silver vaccination table with its published columns."""
    return read_latest(spark, lake.vaccination_silver, schemas.VACCINATION_SILVER).select(*VACCINATION_SILVER_COLUMNS)


def audit_table(spark: SparkSession, table: str) -> DataFrame:
    """Per delivered batch: rows read and rejected by its last load, and silver rows that stem from it now."""
    silver = read_latest(spark, table, StructType().add("batch_id", "long").add("location", "string"))
    kept = silver.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_kept"))
    counted = newest_lines(read_loads(spark, table)).join(kept, "batch_id", "left")
    return counted.withColumn("rows_kept", F.coalesce("rows_kept", F.lit(0)).cast("long")).select(*AUDIT_COLUMNS)


def rejected_rows(flagged: DataFrame) -> DataFrame:
    """Delivery rows that cannot be loaded, with their raw location and date text and the first failing rule."""
    return flagged.where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "batch_id", F.col("raw_location").alias("location"), F.col("raw_date").alias("date"), "reason"
    )


def rejects_table(spark: SparkSession, table: str) -> DataFrame:
    """The quarantined rows of every loaded batch of a silver table."""
    schema = StructType([f for f in schemas.CASE_CLEANED if f.name in {*REJECT_COLUMNS, *_WORKING_COLUMNS, "month"}])
    rows = current_rows(spark, table, schema, read_loads(spark, table))
    return rejected_rows(rows.where(F.col("month") == _QUARANTINE))
