"""Bronze tables: delivered rows as they came, each landed file exactly once.

Every write is a load with a folder of its own.  A file counts once the table's list
of files names its load; the list is written last and as one file, so the rest of a
write that broke off is never read, and its files are taken again whole.  The list
also counts the rows of each batch, so a job finds new batches without reading any rows.
Lists of files have a row per file, so joins send them to every task and leave the
delivered rows where they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelkit.sources.tables import read_if_present

FILES = StructType().add("file", "string").add("batch_id", "long").add("rows", "long").add("load", "string")


def held_files(spark: SparkSession, path: str) -> DataFrame:
    """The table's list of files: ``file``, ``batch_id``, ``rows`` and ``load``."""
    held = read_if_present(spark, f"{path}_files", FILES)
    return held if held is not None else spark.createDataFrame([], FILES)


def add_files(rows: DataFrame, path: str, file: str, counted: Column | None = None) -> None:
    """Add the rows of those files that the table doesn't hold yet.

    ``file`` is the column that tells files apart; it is stored with the rows.  The list
    counts the ``counted`` rows of a file, by default all.
    """
    spark = rows.sparkSession
    held = held_files(spark, path).select(F.col("file").alias(file)).distinct()
    load = uuid.uuid4().hex
    fresh = rows.withColumn(file, F.col(file).cast("string")).join(F.broadcast(held), file, "left_anti").withColumn("load", F.lit(load))
    fresh.write.mode("append").partitionBy("load").parquet(path)
    added = read_if_present(spark, f"{path}/load={load}", fresh.drop("load").schema)
    if added is not None:  # without new rows there is no such folder
        count = F.count(F.lit(1)) if counted is None else F.count_if(counted)
        files = added.groupBy(F.col(file).alias("file"), "batch_id").agg(count.alias("rows"))
        files.withColumn("load", F.lit(load)).repartition(1).write.mode("append").parquet(f"{path}_files")


def stored_rows(spark: SparkSession, path: str, schema: StructType, files: DataFrame | None = None) -> DataFrame:
    """The rows of all files of the table, or of those batches that ``files`` lists."""
    keys = ["load"] if files is None else ["load", "batch_id"]
    listed = (held_files(spark, path) if files is None else files).select(*keys).distinct()
    rows = read_if_present(spark, path, StructType([*schema.fields]).add("load", "string"))
    if rows is None:
        return spark.createDataFrame([], schema)
    return rows.join(F.broadcast(listed), keys, "left_semi").select(*schema.names)


def with_contents_key(rows: DataFrame, file: str) -> DataFrame:
    """Add ``delivery``, a digest of all rows of the same ``file``, for deliveries known only by what they hold."""
    row = F.xxhash64(*rows.columns).cast("decimal(38,0)")
    other = F.bit_xor(F.xxhash64(F.lit(1), *rows.columns))
    files = rows.groupBy(F.col(file).alias("_file")).agg(F.concat_ws(":", F.count(F.lit(1)), F.sum(row), other).alias("delivery"))
    return rows.join(F.broadcast(files), rows[file].eqNullSafe(files["_file"])).drop("_file")
