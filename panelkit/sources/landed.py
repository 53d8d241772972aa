"""Landed CSV files kept as rows (``file_id``, ``source_file``, ``arrived_at``, ``content``).

``add_landed_files`` turns their lines into bronze rows, each file exactly once.
Bronze keeps one row per line: the header line, accepted lines with their fields as
text, and refused lines with a reason and their text.  A file is refused whole when
it is empty (``empty_file``) or its header differs from the expected columns
(``bad_header``; letter case, a byte-order mark and CRLF line ends are no difference),
a line when it has another number of fields (``bad_fields``).  Blank lines are left out.

A file is known by its ``file_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelkit import schemas
from panelkit.sources.bronze import add_files, held_files, stored_rows
from panelkit.sources.deliveries import text_schema

_ACCEPTED = "line_no > 1 and reason is null"


def landed_lines(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per line that isn't blank, with ``reason`` and ``line`` set where it is refused.

    ``line_no`` counts every line of the file; the header is line 1.
    """
    text = F.regexp_replace(F.coalesce("content", F.lit("")), "^\\uFEFF", "")
    header = F.substring_index("_text", "\n", 1)
    same = F.lower(F.regexp_replace(header, "\r$", "")) == ",".join(columns)
    refused = F.when(F.col("_text") == "", "empty_file").when(~same, "bad_header")
    lines = (
        files.withColumn("_text", text)
        .withColumn("_refused", refused)
        .select(
            "source_file", F.col("file_id").alias("batch_id"), "arrived_at", "_refused",
            F.posexplode(F.when(F.col("_refused").isNull(), F.split("_text", "\n")).otherwise(F.array(header))).alias("_pos", "_raw"),
        )
        .withColumn("line", F.regexp_replace("_raw", "\r$", ""))
        .where("_pos = 0 or trim(line) != ''")
    )
    parsed = F.from_csv(
        "line", ", ".join(f"{c} string" for c in (*columns, "_bad")),
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_bad", "escape": '"'},
    )
    reason = F.when(F.col("_pos") == 0, F.col("_refused")).when(F.col("_row._bad").isNotNull(), "bad_fields")
    return lines.withColumn("_row", parsed).withColumn("reason", reason).select(
        "source_file", (F.col("_pos") + 1).cast("long").alias("line_no"), "batch_id", "arrived_at",
        *[f"_row.{c}" for c in columns],
        "reason", F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
    )


def add_landed_files(files: DataFrame, columns: Sequence[str], path: str) -> None:
    """Add the lines of those files that the bronze table at ``path`` doesn't hold yet."""
    spark = files.sparkSession
    held = held_files(spark, path).select(F.col("file").cast("long").alias("file_id")).distinct()
    fresh = files.dropDuplicates(["file_id"]).join(held, "file_id", "left_anti")
    lines = landed_lines(fresh, columns).withColumn("file", F.col("batch_id"))
    add_files(lines, path, "file", F.expr(_ACCEPTED))


def _read_lines(spark: SparkSession, columns: Sequence[str], path: str, files: DataFrame | None = None) -> DataFrame:
    return stored_rows(spark, path, StructType([*schemas.DELIVERY, *text_schema([*columns, "reason", "line"])]), files)


def landed_rows(spark: SparkSession, columns: Sequence[str], path: str, files: DataFrame | None = None) -> DataFrame:
    """The accepted rows of all landed files, or of those that ``files`` lists (see ``stored_rows``)."""
    return _read_lines(spark, columns, path, files).where(_ACCEPTED).drop("reason", "line")


def refused_lines(spark: SparkSession, columns: Sequence[str], path: str) -> DataFrame:
    """Refused lines with their reason; of a file refused whole, its header line."""
    refused = _read_lines(spark, columns, path).where("reason is not null")
    return refused.select("source_file", "line_no", "batch_id", "arrived_at", "reason", "line")
