"""The CSV delivery reader numbers rows per file and keeps the text as delivered.

The delivery files are made up for the tests.  Files are forced into many
small splits so row numbering has to stitch splits together; the expected
rows come from Python's own CSV reader over the same files.
"""

from __future__ import annotations

import csv
import os

import pytest

from panelkit.sources.deliveries import read_delivery_csv, read_delivery_csv_stream, tag_files, text_schema
from panelkit.streaming import ingest

COLUMNS = ["iso_code", "continent", "location", "date", "population", "total_cases"]


def _make_rows(n: int, tag: str) -> list[list[str]]:
    rows = []
    for i in range(n):
        rows.append(["FRA", "Europe", f"France {tag}", f"2021-01-{1 + i % 28:02d}", "67,000,000", f"{i},{i:03d}"])
    # Odd rows: blanks, padding with a no-break space, a repeated line, a quoted comma.
    rows.append(["", "", "  ", "not-a-date", "", "n/a"])
    rows.append(["FRA", "Europe", " France ", "1/31/2021", "67000000", "12.0"])
    rows.append(rows[-1])
    return rows


def _write(folder: str, name: str, rows: list[list[str]]) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", newline="", encoding="utf-8") as f:
        writer = csv.writer(f)
        writer.writerow(COLUMNS)
        writer.writerows(rows)
    return path


def _expected(folder: str) -> dict[str, list[tuple]]:
    out = {}
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name), newline="", encoding="utf-8") as f:
            body = list(csv.reader(f))[1:]
        out[name] = [(i + 1, *[v if v != "" else None for v in row]) for i, row in enumerate(body)]
    return out


def _by_file(rows) -> dict[str, list[tuple]]:
    out: dict[str, list[tuple]] = {}
    for r in rows:
        out.setdefault(os.path.basename(r["source_file"]), []).append((r["line_no"], *[r[c] for c in COLUMNS]))
    return {k: sorted(v) for k, v in out.items()}


@pytest.fixture()
def small_splits(spark):
    keys = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    old = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_rows_numbered_per_file_across_splits(spark, scratch_dir, small_splits):
    landing = os.path.join(scratch_dir, "landing")
    _write(landing, "a.csv", _make_rows(60, "a"))
    _write(landing, "b.csv", _make_rows(7, "b"))
    raw = spark.read.schema(text_schema(COLUMNS)).option("header", "true").csv(landing)
    assert tag_files(raw, COLUMNS).select("source_file", "_split").distinct().count() > 4
    df = read_delivery_csv(spark, landing, COLUMNS)
    assert df.columns == ["source_file", "line_no", "batch_id", "arrived_at", *COLUMNS]
    rows = df.collect()
    assert _by_file(rows) == _expected(landing)
    batches = {}
    for r in rows:
        batches.setdefault(os.path.basename(r["source_file"]), set()).add(r["batch_id"])
    assert all(len(v) == 1 for v in batches.values())


def test_header_must_match_columns(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    _write(landing, "a.csv", _make_rows(3, "a"))
    swapped = [COLUMNS[1], COLUMNS[0], *COLUMNS[2:]]
    with pytest.raises(Exception):
        read_delivery_csv(spark, landing, swapped).collect()


def test_csv_stream_ingests_each_file_once(spark, scratch_dir, small_splits):
    landing = os.path.join(scratch_dir, "landing")
    bronze = os.path.join(scratch_dir, "bronze")
    checkpoint = os.path.join(scratch_dir, "checkpoint")

    def run():
        stream = read_delivery_csv_stream(spark, landing, COLUMNS)
        ingest.ingest_csv_to_bronze(stream, COLUMNS, bronze, checkpoint)

    _write(landing, "a.csv", _make_rows(40, "a"))
    run()
    _write(landing, "b.csv", _make_rows(5, "b"))
    run()
    run()
    got = spark.read.parquet(bronze).collect()
    assert _by_file(got) == _expected(landing)
