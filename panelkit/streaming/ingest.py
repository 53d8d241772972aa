"""Exactly-once ingestion of delivered rows into bronze, and the streaming
upsert of deliveries into silver.

Deliveries are files landing in a folder.  A file stream source with an
explicit all-text schema picks up each new file once; its checkpoint records
which files were consumed, so a stop and restart resumes where it stopped.
Each micro-batch is written with ``foreachBatch`` as one load of the bronze table
(``panelkit.sources.bronze``).  A file is known by its path, as in Spark's file source:
one that bronze already holds (a micro-batch replayed after a failure or with a new
checkpoint) is skipped, any other is added, whatever it holds.  A batch may thus
come in several files and micro-batches, and equal lines and equal files stay repeated.

Ordered running totals are not allowed on streams and a watermark would drop
the late corrections this data carries, so only ingestion and the keyed
merge run as streams; the analyses run in batch over silver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from panelkit.plans.silver import Lake, load_case_batches, unread_batches
from panelkit.schemas import CASE_FEED
from panelkit.sources.bronze import add_files, stored_rows
from panelkit.sources.deliveries import number_lines
from panelkit.sources.landed import add_landed_files


def read_delivery_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of delivered rows, each with its ``landed_file``, from the files under ``source``, oldest files first."""
    reader = spark.readStream.schema(schema).format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source).withColumn("landed_file", F.col("_metadata.file_path"))


def _run_until_caught_up(stream: DataFrame, handler, checkpoint: str, name: str) -> StreamingQuery:
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def ingest_to_bronze(stream: DataFrame, bronze_path: str, checkpoint: str, name: str = "ingest") -> StreamingQuery:
    """Append every delivered row to bronze exactly once, consuming all input available now.

    Rows are written as delivered: no trimming, parsing or de-duplication.
    """

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        add_files(batch, bronze_path, "landed_file")

    return _run_until_caught_up(stream, write_batch, checkpoint, name)


def ingest_csv_to_bronze(
    stream: DataFrame,
    columns: Sequence[str],
    bronze_path: str,
    checkpoint: str,
    batch_id: Column | None = None,
    name: str = "ingest_csv",
) -> StreamingQuery:
    """Ingest delivered CSV files (a stream from ``read_delivery_csv_stream``) into bronze.

    Each micro-batch is numbered line by line per file and written like any
    other delivery: bronze keeps the text as delivered.
    """

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        add_files(number_lines(batch, columns, batch_id), bronze_path, "source_file")

    return _run_until_caught_up(stream, write_batch, checkpoint, name)


def ingest_landed_files(stream: DataFrame, columns: Sequence[str], bronze_path: str, checkpoint: str, name: str = "ingest_landed") -> StreamingQuery:
    """Add a stream of landed files, one row per file with its text, to bronze (see ``add_landed_files``)."""

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        add_landed_files(batch, columns, bronze_path)

    return _run_until_caught_up(stream, write_batch, checkpoint, name)


def upsert_case_silver(
    stream: DataFrame, aliases: DataFrame, lake: Lake, checkpoint: str, name: str = "upsert_case_silver"
) -> StreamingQuery:
    """Clean each micro-batch of case deliveries and merge it into silver by key.

    Each micro-batch goes to bronze first; then every batch with new rows is loaded whole
    from there (``unread_batches``), so a batch that comes in parts keeps all its rejects
    and audit counts, and what a broken-off load left is made up for.  The greatest
    ``(batch_id, line_no)`` wins, so arrival order, replays and restarts do not change
    the final table.
    """

    def merge_batch(batch: DataFrame, epoch_id: int) -> None:
        add_files(batch, lake.case_bronze, "landed_file")
        spark = batch.sparkSession
        new = unread_batches(spark, lake.case_bronze, lake.case_silver)
        if new is not None:
            load_case_batches(spark, stored_rows(spark, lake.case_bronze, CASE_FEED, new), aliases, lake)

    return _run_until_caught_up(stream, merge_batch, checkpoint, name)
