"""Delivered CSV files read as all-text rows with their delivery position.

A delivery is a CSV file with a header.  Every column is read as text with an
explicit schema, and the header is checked against the expected column names
(``enforceSchema=false``), so a reordered or renamed column fails the load
instead of binding values to the wrong names.  Each row gets

- ``source_file``: the file it came from,
- ``line_no``: its 1-based row number inside that file (header excluded),
- ``arrived_at``: the file's modification time,
- ``batch_id``: one value per file, by default the arrival time in
  milliseconds followed by six digits drawn from the file's path, so a later
  delivery has a greater id and files of one moment have ids of their own.

Row numbers are computed without reading a file in one task: large files are
scanned as many splits, each split counts its rows, a running sum over the
splits of a file (a few rows per file) gives each split's first row number,
and that offset is joined back to the rows.  Files are read line by line
(``multiLine`` off) so they stay splittable; a quoted field cannot hold a
line break.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

DELIVERY_COLUMNS = ("source_file", "line_no", "batch_id", "arrived_at")


def text_schema(columns: Sequence[str]) -> StructType:
    """An all-text schema for the data columns of a delivery."""
    return StructType([StructField(c, StringType()) for c in columns])


def _csv_options(options: Mapping[str, str] | None) -> dict[str, str]:
    return {"header": "true", "enforceSchema": "false", "multiLine": "false", **(options or {})}


def tag_files(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the data columns and add the file, split start and modification time of each row."""
    return raw.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        *columns,
    )


def number_lines(tagged: DataFrame, columns: Sequence[str], batch_id: Column | None = None) -> DataFrame:
    """Add ``line_no`` and ``batch_id`` to rows from ``tag_files``; return delivery rows.

    Within a scan task the rows of one split are contiguous and numbered
    consecutively by ``monotonically_increasing_id``, so a row's index in its
    split is its id minus the split's smallest id.  The per-split row counts
    are aggregated (one row per split), turned into offsets with a running sum
    per file, and joined back on (file, split).
    """
    rows = tagged.withColumn("_pos", F.monotonically_increasing_id())
    splits = rows.groupBy("source_file", "_split").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    in_file = Window.partitionBy("source_file").orderBy("_split")
    splits = splits.withColumn(
        "_offset", F.sum("_rows").over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    ).select("source_file", "_split", "_first", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    numbered = rows.join(splits, ["source_file", "_split"])
    line_no = F.col("_offset") + (F.col("_pos") - F.col("_first")) + F.lit(1)
    arrival = F.unix_millis("arrived_at") * 1_000_000 + F.pmod(F.xxhash64("source_file"), F.lit(1_000_000))
    batch = batch_id if batch_id is not None else arrival
    return numbered.select(
        "source_file",
        line_no.cast("long").alias("line_no"),
        batch.cast("long").alias("batch_id"),
        "arrived_at",
        *columns,
    )


def read_delivery_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    batch_id: Column | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Delivered CSV files under ``path`` as all-text rows with their delivery position.

    ``columns`` lists the header names in file order.  ``batch_id`` may be any
    expression over ``source_file`` and ``arrived_at``; the default orders files
    by arrival.  ``options`` are passed to the CSV reader.
    """
    raw = spark.read.schema(text_schema(columns)).options(**_csv_options(options)).csv(path)
    return number_lines(tag_files(raw, columns), columns, batch_id)


def read_delivery_csv_stream(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    options: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of delivered CSV rows tagged by ``tag_files``; apply ``number_lines`` per micro-batch.

    Row numbering needs a join, so it runs inside ``foreachBatch`` on each
    micro-batch, where the rows of a file arrive together.
    """
    reader = spark.readStream.schema(text_schema(columns)).options(**_csv_options(options))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return tag_files(reader.csv(path), columns)
