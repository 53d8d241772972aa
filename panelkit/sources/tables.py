"""Readers for the Parquet tables of a data folder.

A data folder holds one Parquet table per name (``<dir>/<name>.parquet``, a
file or a folder of files).  Every reader applies the table's explicit schema,
so Spark plans the scan without touching the data and later projections and
filters reach the Parquet reader (``ReadSchema`` / ``PushedFilters``).
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelkit import schemas

TABLE_SCHEMAS: dict[str, StructType] = {
    "death_panel": schemas.DEATH_PANEL,
    "vaccination_panel": schemas.VACCINATION_PANEL,
    "case_feed": schemas.CASE_FEED,
    "vaccination_feed": schemas.VACCINATION_FEED,
    "case_feed_csv": schemas.LANDED_FILES,
    "location_aliases": schemas.LOCATION_ALIASES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_stream_path(data_dir: str, name: str) -> str:
    """A path the file stream source accepts for a named table, a single file or a folder.

    The source wants a pattern for a single file; this one matches the exact name only.
    """
    return f"{table_path(data_dir, name)[:-1]}[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named table with its explicit schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The table at ``path`` read with ``schema``, or None before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def death_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed case and death panel."""
    return read_table(spark, data_dir, "death_panel")


def vaccination_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vaccination panel as imported (people counts still text)."""
    return read_table(spark, data_dir, "vaccination_panel")


def spread(df: DataFrame, tasks: int | None) -> DataFrame:
    """Deal the rows of a scan round-robin to ``tasks`` tasks; None leaves the scan as it is.

    A feed stored as many files, or as one large file, already scans as many tasks.
    Dealing pays where a single small file feeds costly row-by-row parsing.

    The dealt rows are observed: their count is reported to query listeners as
    ``rows`` under a name starting with ``rows_read_``.  The observation also keeps
    filters above the dealing; Catalyst moves a filter below a plain repartition,
    which would put the parsing it needs back into the few scan tasks.
    """
    if tasks is None:
        return df
    return df.repartition(tasks).observe(f"rows_read_{uuid.uuid4().hex}", F.count(F.lit(1)).alias("rows"))


def case_feed(spark: SparkSession, data_dir: str, tasks: int | None = None) -> DataFrame:
    """Every delivered case row, all data columns text; ``tasks`` as in ``spread``."""
    return spread(read_table(spark, data_dir, "case_feed"), tasks)


def vaccination_feed(spark: SparkSession, data_dir: str, tasks: int | None = None) -> DataFrame:
    """Every delivered vaccination row, all data columns text; ``tasks`` as in ``spread``."""
    return spread(read_table(spark, data_dir, "vaccination_feed"), tasks)


def location_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated spellings of location names."""
    return read_table(spark, data_dir, "location_aliases")
