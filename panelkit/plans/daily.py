"""The whole daily run: deliveries to bronze, silver, audit and published views."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import schemas
from panelkit.plans import silver
from panelkit.plans.stored_views import publish_silver_views
from panelkit.sources.bronze import add_files, stored_rows, with_contents_key
from panelkit.sources.landed import add_landed_files, landed_rows

_log = logging.getLogger(__name__)


@contextmanager
def _stage(name: str) -> Iterator[None]:
    """Log a stage's failure before it ends the run."""
    try:
        yield
    except Exception:
        _log.exception("daily load failed while %s", name)
        raise


def run_daily_load(
    spark: SparkSession, case_files: DataFrame, vaccination_feed: DataFrame, aliases: DataFrame, lake: silver.Lake
) -> None:
    """Bring new deliveries into the lake's tables and publish the views over silver.

    ``case_files`` are landed CSV files, ``vaccination_feed`` delivered rows.  Deliveries
    that bronze already holds are skipped, and silver takes up every batch that no
    finished load has read, so a run that failed is made up for by the next.
    """
    with _stage("adding case files to bronze"):
        add_landed_files(case_files, schemas.CASE_FEED_COLUMNS, lake.landed_cases)
    with _stage("adding vaccination rows to bronze"):
        add_files(with_contents_key(vaccination_feed, "source_file"), lake.vaccination_bronze, "delivery")
    with _stage("loading cases into silver"):
        new = silver.unread_batches(spark, lake.landed_cases, lake.case_silver)
        if new is not None:
            silver.load_case_batches(spark, landed_rows(spark, schemas.CASE_FEED_COLUMNS, lake.landed_cases, new), aliases, lake)
    with _stage("loading vaccinations into silver"):
        new = silver.unread_batches(spark, lake.vaccination_bronze, lake.vaccination_silver)
        if new is not None:
            doses = stored_rows(spark, lake.vaccination_bronze, schemas.VACCINATION_FEED, new)
            silver.load_vaccination_batches(spark, doses, aliases, lake)
    with _stage("publishing views"):
        publish_silver_views(spark, lake)


def silver_side_by_side(spark: SparkSession, lake: silver.Lake) -> DataFrame:
    """One row per location and day found in either silver table."""
    cases = silver.case_silver(spark, lake).withColumnRenamed("batch_id", "case_batch_id")
    doses = silver.vaccination_silver(spark, lake).withColumnsRenamed(
        {"batch_id": "vaccination_batch_id", "iso_code": "_vaccination_code"}
    )
    both = cases.join(doses, ["location", "date"], "full").withColumn("iso_code", F.coalesce("iso_code", "_vaccination_code"))
    return both.select(
        "location", "date", "iso_code", "continent",
        "population", "total_cases", "new_cases", "total_deaths", "new_deaths",
        "total_vaccinations", "people_vaccinated", "people_fully_vaccinated", "new_vaccinations",
        "people_vaccinated_per_hundred", "case_batch_id", "vaccination_batch_id",
    )
