"""Time-series building blocks over a panel, per entity in date order.

Running totals use a RANGE frame: rows sharing a date share one total, and a
repeated key never splits a day.  They are computed on one row per
(entity, date) after a map-side combined aggregate, so the window input is
bounded by the number of report days however many copies a key has, and
the per-day totals are joined back to the rows.

Trailing windows count rows, not days ("7-day" means 7 rows), so gaps in a
series widen the frame.  Equal dates are ordered by a fixed tie-break.  They run
on blocks of days (``cut_series``), so one task never sorts a whole long series.

``first_crossing`` and ``peak_row`` pick one whole row per entity with a
grouped ``min``/``max`` over a struct: a partial aggregate on every map task
keeps only one candidate per entity before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def entity_window(by: Sequence[str] = ("location",), order: Sequence[str] = ("date",)):
    """``Window.partitionBy(by).orderBy(order)``; its default frame is RANGE up to the current row."""
    return Window.partitionBy(*by).orderBy(*order)


def daily_running_totals(
    daily: DataFrame,
    values: Mapping[str, Column | str],
    by: Sequence[str] = ("location",),
    order: str = "date",
) -> DataFrame:
    """Running totals over a table with one row per (entity, date).

    ``values`` maps output names to per-day amounts.  Use it after
    aggregating each day's rows, then join the totals back on the key.
    """
    w = entity_window(by, (order,)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        *daily.columns,
        *[F.sum(_col(v)).over(w).alias(name) for name, v in values.items()],
    )


def step_changes(daily: DataFrame, by: Sequence[str], values: Sequence[str], order: str = "date") -> DataFrame:
    """Replace each value by its change since the entity's last value that isn't NULL.

    The running total of the changes of many entities is then the sum of each one's latest
    value, whatever days they report on.  ``daily`` has one row per entity and day.
    """
    before = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return daily.withColumns({v: F.col(v) - F.coalesce(F.last(v, ignorenulls=True).over(before), F.lit(0)) for v in values})


def cut_series(df: DataFrame, n: int, block_rows: int = 1_000_000) -> DataFrame:
    """Cut each location's rows into blocks of days for windows over ``n`` trailing rows.

    Adds ``_block`` and ``_own``.  A block holds the days that start within the same
    ``block_rows`` rows of the series, and a copy of the ``n - 1`` days before them,
    which have ``n - 1`` rows at least.  Run the window per (location, ``_block``), then
    keep the rows that are ``_own``.  The rows of one day stay together.
    """
    day = F.coalesce("date", F.lit("0001-01-01").cast("date"))
    series = Window.partitionBy("_place").orderBy("_day")
    days = df.groupBy(F.col("location").alias("_place"), day.alias("_day")).agg(F.count(F.lit(1)).alias("_rows"))
    days = days.select(
        "_place", "_day",
        F.floor((F.sum("_rows").over(series) - F.col("_rows")) / block_rows).alias("_block"),
        F.min("_day").over(series.rowsBetween(1 - n, Window.currentRow)).alias("_before"),
    )
    blocks = days.groupBy("_place", "_block").agg(
        F.min("_before").alias("_before"), F.min("_day").alias("_first"), F.max("_day").alias("_last")
    )
    held = F.col("location").eqNullSafe(F.col("_place")) & day.between(F.col("_before"), F.col("_last"))
    return df.join(blocks, held).withColumn("_own", day >= F.col("_first")).drop("_place", "_before", "_first", "_last")


def spread_series(daily: DataFrame, rows: int, by: Sequence[str] = ("location",), task_rows: int = 250_000) -> DataFrame:
    """Deal whole series to as many tasks as ``rows`` rows need at ``task_rows`` each.

    For chains of windows and sorts over the same series, which hold several copies of a
    task's rows: the memory of a task then stays the same however many series there are.
    """
    return daily.repartition(1 + rows // task_rows, *by)


def first_crossing(
    df: DataFrame,
    condition: Column,
    by: Sequence[str] = ("location",),
    order: str = "date",
) -> DataFrame:
    """The whole earliest row meeting ``condition`` per entity; entities never meeting it are absent.

    Among rows on the earliest date the smallest remaining column values win,
    which makes the choice deterministic.
    """
    rest = [c for c in df.columns if c not in (*by, order)]
    best = F.min(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_row")
    return df.where(condition).groupBy(*by).agg(best).select(*by, "_row.*")


def peak_row(
    df: DataFrame,
    value: str,
    by: Sequence[str] = ("location",),
    order: str = "date",
) -> DataFrame:
    """The whole row with the largest ``value`` per entity, the earliest date winning ties.

    NULL values rank last, so an entity whose values are all NULL still gives
    its earliest row.  Remaining ties go to the largest remaining columns.
    """
    rest = [c for c in df.columns if c not in (*by, order, value)]
    key = F.struct(
        F.col(value).isNotNull().alias("_has"),
        F.col(value).alias("_v"),
        (-F.unix_date(F.col(order))).alias("_early"),
        F.col(order).alias(order),
        F.col(value).alias(value),
        *[F.col(c) for c in rest],
    )
    picked = df.groupBy(*by).agg(F.max(key).alias("_row"))
    return picked.select(*by, F.col(f"_row.{order}").alias(order), f"_row.{value}", *[f"_row.{c}" for c in rest])
