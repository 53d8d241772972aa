"""Trailing windows over blocks of days equal the same windows over whole series."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelkit.operators.series import cut_series


@pytest.mark.parametrize("block_rows", [1, 3, 10, 1000])
def test_blocks_do_not_change_trailing_sums(spark, block_rows):
    days = [dt.date(2021, 1, 1) + dt.timedelta(days=2 * i) for i in range(20)]
    rows = [("a", day, 100 * i + copy) for i, day in enumerate(days) for copy in range(1 + 12 * (i == 7) + i % 3)]
    rows += [("b", days[0], 1), ("b", None, 5), ("b", None, 6), (None, days[3], 7)]
    df = spark.createDataFrame(rows, "location string, date date, value long")

    def sums(frame, *by):
        w = Window.partitionBy(*by).orderBy("date", "value").rowsBetween(-6, Window.currentRow)
        return frame.withColumn("total", F.sum("value").over(w))

    cut = sums(cut_series(df, 7, block_rows), "location", "_block")
    got = cut.where("_own").select("location", "date", "value", "total").collect()
    want = sums(df, "location").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)
    if block_rows < 10:
        assert cut.where("location = 'a'").select("_block").distinct().count() > 5
