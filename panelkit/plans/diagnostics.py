"""Data-quality diagnostics of the panels and the delivery feed.

They explain the quirks the analyses must survive: missing report days that
stretch row-based windows, repeated keys, changing populations, downward
revisions, re-delivered corrections and late arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit import defaults
from panelkit.functions.parsing import directory_of, parse_report_date
from panelkit.operators.quality import flag_case_rows


def reporting_gaps(cases: DataFrame) -> DataFrame:
    """Consecutive distinct report dates of a location more than one day apart.

    The window runs over distinct (location, date) pairs, so its input per
    location is bounded by the number of calendar days.
    """
    days = cases.select("location", "date").where(F.col("date").isNotNull()).distinct()
    w = Window.partitionBy("location").orderBy("date")
    nxt = days.withColumn("gap_end", F.lead("date").over(w))
    missing = F.datediff("gap_end", "date") - 1
    return nxt.where(missing > 0).select(
        "location",
        F.col("date").alias("gap_start"),
        "gap_end",
        missing.cast("int").alias("missing_days"),
    )


def duplicate_key_report(cases: DataFrame) -> DataFrame:
    """Location-days present more than once, and whether the copies differ.

    Identical rows are first collapsed with a grouped count (NULLs compare
    equal in grouping), then the versions per key are counted; both steps
    combine map-side, so a key repeated millions of times stays cheap.
    """
    versions = cases.groupBy(*cases.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy("location", "date").agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_versions")
    )
    return per_key.where(F.col("copies") > 1).select(
        "location",
        "date",
        F.col("copies").cast("long").alias("copies"),
        "distinct_versions",
        (F.col("distinct_versions") > 1).alias("conflicting"),
    )


def population_changes(cases: DataFrame) -> DataFrame:
    """Locations reporting more than one population, with each value's first and last date."""
    spans = (
        cases.where(F.col("population").isNotNull())
        .groupBy("location", "population")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    values = F.count(F.lit(1)).over(Window.partitionBy("location"))
    return spans.withColumn("_values", values).where(F.col("_values") > 1).drop("_values")


def negative_flow_report(cases: DataFrame) -> DataFrame:
    """Rows with negative daily cases or deaths: downward revisions of the totals."""
    return cases.where((F.col("new_cases") < 0) | (F.col("new_deaths") < 0)).select(
        "location", "date", "new_cases", "new_deaths", "total_cases"
    )


def feed_revisions(feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Location-days delivered in two or more batches, with the first and last versions' cases.

    Within a batch the row with the largest line number is that batch's
    version.  Two grouped ``min``/``max`` passes over structs keep one
    candidate per key on every map task, so the heavily re-sent keys of a
    mirror source cost no more shuffle than any other key.
    """
    rows = flag_case_rows(feed, aliases, defaults.CASE_COUNT_COLUMNS)
    version = F.when(F.col("reason").isNull(), F.struct("line_no", "new_cases"))
    per_batch = (
        rows.groupBy("location", "report_date", "batch_id")
        .agg(F.max(version).alias("_v"))
        .where(F.col("_v").isNotNull())
    )
    per_key = per_batch.groupBy("location", "report_date").agg(
        F.count(F.lit(1)).alias("batches"),
        F.min(F.struct("batch_id", F.col("_v.new_cases").alias("new_cases"))).alias("_first"),
        F.max(F.struct("batch_id", F.col("_v.new_cases").alias("new_cases"))).alias("_last"),
    )
    return per_key.where(F.col("batches") >= 2).select(
        "location",
        "report_date",
        "batches",
        F.col("_first.batch_id").alias("first_batch"),
        F.col("_last.batch_id").alias("last_batch"),
        F.col("_first.new_cases").alias("first_new_cases"),
        F.col("_last.new_cases").alias("last_new_cases"),
        (~F.col("_first.new_cases").eqNullSafe(F.col("_last.new_cases"))).alias("changed"),
    )


def arrival_lag_summary(feed: DataFrame) -> DataFrame:
    """Rows per source and delivery delay in days (arrival day minus report day).

    ``arrived_at`` holds UTC wall-clock time, so its calendar date is the
    UTC arrival day whatever the session time zone.
    """
    report_date = parse_report_date("date")
    lag = F.datediff(F.to_date(F.col("arrived_at")), report_date)
    return (
        feed.where(report_date.isNotNull())
        .groupBy(directory_of("source_file").alias("source"), lag.cast("int").alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
