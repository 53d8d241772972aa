"""Panel building blocks: filters, grouped aggregates, sorts and top-k.

Each function maps a DataFrame to a DataFrame and works on any panel: the
entity, date and value columns are arguments.  Filters are plain predicates
on scanned columns so Catalyst pushes them into the Parquet reader and across
the join; aggregates are ordinary ``groupBy`` aggregates so Spark combines
them map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.ratios import at_least_fraction


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def filter_countries(df: DataFrame, continent: str = "continent") -> DataFrame:
    """Keep country rows: those with a continent."""
    return df.where(F.col(continent).isNotNull())


def filter_areas(df: DataFrame, continent: str = "continent") -> DataFrame:
    """Keep aggregate-area rows: those without a continent (World, continents, income bands)."""
    return df.where(F.col(continent).isNull())


def filter_entity(df: DataFrame, entity: str, column: str = "location") -> DataFrame:
    """Keep the rows of one entity, compared exactly."""
    return df.where(F.col(column) == F.lit(entity))


def filter_cohort(df: DataFrame, cohort: Iterable[str], column: str = "location") -> DataFrame:
    """Keep the rows whose entity is in the cohort, compared exactly."""
    return df.where(F.col(column).isin(list(cohort)))


def group_max(
    df: DataFrame, keys: Sequence[str], value: str, alias: str | None = None
) -> DataFrame:
    """Largest non-NULL value per group; NULL when the group has none."""
    return df.groupBy(*keys).agg(F.max(value).alias(alias or f"max_{value}"))


def group_sum(df: DataFrame, keys: Sequence[str], values: Mapping[str, Column | str]) -> DataFrame:
    """Several sums per group (``alias -> column``); NULL for an all-NULL group."""
    return df.groupBy(*keys).agg(*[F.sum(_col(c)).alias(a) for a, c in values.items()])


def threshold_dates(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    base: Column | str,
    fractions: Mapping[str, str | Decimal],
    date: str = "date",
) -> DataFrame:
    """Earliest date reaching each threshold, all in one grouped pass.

    For every ``alias -> fraction`` the result holds the smallest ``date``
    with ``value >= base * fraction`` (inclusive), NULL if never reached.
    """
    return df.groupBy(*keys).agg(
        *[
            F.min(F.when(at_least_fraction(value, base, frac), F.col(date))).alias(alias)
            for alias, frac in fractions.items()
        ]
    )


def sort_ascending(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ascending on the keys, NULLs first."""
    return df.orderBy(*[F.asc_nulls_first(k) for k in keys])


def sort_descending(df: DataFrame, metric: str, *then: str) -> DataFrame:
    """Sort on a metric descending with NULLs last, then on further keys ascending."""
    return df.orderBy(F.desc_nulls_last(metric), *[F.asc_nulls_first(k) for k in then])


def top_k(df: DataFrame, metric: str, k: int, *tie: str) -> DataFrame:
    """The first ``k`` rows by ``metric`` descending; ties are broken by ``tie`` ascending.

    Spark plans ``orderBy(...).limit(k)`` as a per-partition top-k followed by
    a single merge of ``k`` rows per partition, never a full sort.
    """
    return sort_descending(df, metric, *tie).limit(k)
