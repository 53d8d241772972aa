"""Data-quality steps that turn delivered text rows into typed rows.

Order of the cleansing stages: standardise location names, parse dates,
coerce counts, flag the first failing rule, keep the newest version of each
key.  Each stage adds columns and never drops rows, so the same flagged frame
feeds both the accepted (silver) and the rejected (quarantine) outputs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.parsing import (
    DECIMAL_PATTERN,
    blank_to_null,
    clean_text,
    count_from_text,
    count_text,
    date_from_text,
    lookup_key,
    parse_report_date,
)

# Rejection reasons, in the order the rules are checked.
BAD_LOCATION = "bad_location"
BAD_DATE = "bad_date"
BAD_NUMBER = "bad_number"


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """One row per case-insensitive alias key: canonical location and alias code.

    Spellings that differ only in case collapse into one key; if they named
    different places the smallest name wins with its own code (any code beats
    none), so the lookup never multiplies rows.  The table grows with the number of locations, so the join that
    uses it carries no broadcast hint: Spark broadcasts it only when its size
    check allows and sort-merge joins it otherwise.
    """
    code = blank_to_null("iso_code")
    named = aliases.groupBy(lookup_key("alias").alias("_alias_key"), F.col("location").alias("_alias_location")).agg(
        F.max(code).alias("_alias_iso")
    )
    first = F.min(F.when(F.col("_alias_location").isNotNull(), F.struct("_alias_location", "_alias_iso")))
    return named.groupBy("_alias_key").agg(first.alias("_first")).select("_alias_key", "_first.*")


def standardize_locations(
    df: DataFrame,
    aliases: DataFrame,
    location: str = "location",
    iso_code: str = "iso_code",
    continent: str | None = "continent",
) -> DataFrame:
    """Map raw location spellings to canonical names and codes.

    Adds ``raw_location`` (the delivered text) and ``matched``; replaces
    ``location`` with the alias's canonical name (or the trimmed text when no
    alias matches) and ``iso_code`` with the alias's code, else the trimmed
    delivered code (blank is NULL).  A blank ``continent`` becomes NULL.
    """
    lookup = alias_lookup(aliases)
    joined = df.withColumn("_key", lookup_key(location)).join(
        lookup, F.col("_key") == F.col("_alias_key"), "left"
    )
    matched = F.col("_alias_key").isNotNull()
    out = joined.withColumns(
        {
            "raw_location": F.col(location),
            location: F.when(matched, F.col("_alias_location")).otherwise(clean_text(location)),
            iso_code: F.coalesce(F.col("_alias_iso"), blank_to_null(iso_code)),
            "matched": matched,
        }
    )
    if continent is not None and continent in df.columns:
        out = out.withColumn(continent, blank_to_null(continent))
    return out.drop("_key", "_alias_key", "_alias_location", "_alias_iso")


def normalize_dates(df: DataFrame, column: str = "date") -> DataFrame:
    """Add ``raw_date`` (the text), ``report_date`` (parsed) and ``date_ok``."""
    parsed = parse_report_date(column)
    return df.withColumns(
        {"raw_date": F.col(column), "report_date": parsed, "date_ok": parsed.isNotNull()}
    )


def _unparsed(c: str) -> Column:
    """True where the text of a column is present and not blank, but ``_n_<c>``, its value, is missing."""
    return F.coalesce(F.col(c).isNotNull() & (F.col(f"_t_{c}") != "") & F.col(f"_n_{c}").isNull(), F.lit(False))


def coerce_numerics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace count text columns by 64-bit integers and add ``bad_columns``.

    ``bad_columns`` counts the columns whose text is present, not blank and
    not an integer form; such values become NULL.  Negative values are kept.
    """
    parsed = df.withColumns({f"_t_{c}": count_text(c) for c in columns}).withColumns({f"_n_{c}": count_from_text(f"_t_{c}") for c in columns})
    bad = sum((_unparsed(c).cast("int") for c in columns), F.lit(0))
    helpers = [f"{kind}{c}" for kind in ("_t_", "_n_") for c in columns]
    return parsed.withColumn("bad_columns", bad).withColumns({c: F.col(f"_n_{c}") for c in columns}).drop(*helpers)


def _first_failure(bad_location: Column, bad_date: Column, bad_number: Column) -> Column:
    return (
        F.when(bad_location, F.lit(BAD_LOCATION))
        .when(bad_date, F.lit(BAD_DATE))
        .when(bad_number, F.lit(BAD_NUMBER))
    )


def _flag_rows(
    feed: DataFrame,
    aliases: DataFrame,
    counts: Sequence[str],
    decimals: Sequence[str],
    continent: str | None,
) -> DataFrame:
    """Every cleansing stage in four projections over one pass of the rows.

    The first projection trims each parsed text column, the second parses the
    date and the counts, the third derives the rejection reason, and the fourth the
    canonical location.  Spark keeps the projections apart because their values
    are reused, so nothing is trimmed or parsed twice on a row.  Only the last one needs
    the aliases: the rows go to that join without the texts that are parsed by then.
    """
    trimmed = feed.withColumns(
        {
            "_t_location": clean_text("location"),
            "_t_date": clean_text("date"),
            **{f"_t_{c}": count_text(c) for c in counts},
            **{f"_t_{c}": clean_text(c) for c in decimals},
        }
    )
    parsed = {f"_n_{c}": count_from_text(f"_t_{c}") for c in counts}
    parsed |= {f"_n_{c}": F.when(F.col(f"_t_{c}").rlike(DECIMAL_PATTERN), F.col(f"_t_{c}").try_cast("double")) for c in decimals}
    trimmed = trimmed.withColumns({"_n_date": date_from_text("_t_date"), **parsed})
    report_date = F.col("_n_date")
    bad_number = reduce(Column.__or__, (_unparsed(c) for c in (*counts, *decimals)), F.lit(False))
    typed = trimmed.withColumns(
        {
            "reason": _first_failure(
                F.coalesce(F.col("_t_location") == "", F.lit(True)), report_date.isNull(), bad_number
            ),
            "raw_location": F.col("location"),
            "raw_date": F.col("date"),
            "report_date": report_date,
            "date_ok": report_date.isNotNull(),
            "bad_columns": sum((_unparsed(c).cast("int") for c in counts), F.lit(0)),
            **{c: F.col(f"_n_{c}") for c in (*counts, *decimals)},
        }
    )
    joined = typed.join(alias_lookup(aliases), F.upper(F.col("_t_location")) == F.col("_alias_key"), "left")
    matched = F.col("_alias_key").isNotNull()
    columns = {
        "location": F.when(matched, F.col("_alias_location")).otherwise(F.col("_t_location")),
        "iso_code": F.coalesce(F.col("_alias_iso"), blank_to_null("iso_code")),
        "matched": matched,
    }
    if continent is not None:
        columns[continent] = blank_to_null(continent)
    helpers = [c for c in joined.columns if c.startswith(("_t_", "_n_", "_alias_"))]
    return joined.withColumns(columns).drop(*helpers)


def flag_case_rows(feed: DataFrame, aliases: DataFrame, counts: Sequence[str]) -> DataFrame:
    """Delivered case rows with a ``reason`` column and every cleansing stage applied.

    Raw text stays in ``raw_location`` and ``raw_date``; ``location``,
    ``iso_code``, ``continent``, ``report_date`` and the counts are typed.
    """
    return _flag_rows(feed, aliases, counts, (), "continent")


def flag_vaccination_rows(feed: DataFrame, aliases: DataFrame, counts: Sequence[str]) -> DataFrame:
    """Delivered vaccination rows with a ``reason`` column and every cleansing stage applied.

    The coverage text ``people_vaccinated_per_hundred`` must be a decimal
    number or blank.
    """
    return _flag_rows(feed, aliases, counts, ("people_vaccinated_per_hundred",), None)


def deduplicate_latest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("batch_id", "line_no"),
    keep: Column | None = None,
) -> DataFrame:
    """One row per key: the greatest ``order`` tuple wins, then the greatest values.

    Computed as a grouped ``max`` over a struct, so each map task keeps only
    its best candidate per key before the shuffle: a key delivered millions of
    times costs one row of shuffle per task, and identical repeats collapse.
    The result does not depend on input order and applying it twice changes
    nothing.

    ``keep`` restricts the candidates (rows where it is false or NULL never
    win, and keys with no kept row are absent).  It is applied inside the
    aggregate rather than as a filter before it, so the row-level work that
    decides it runs after the input has been spread over the cluster.
    """
    rest = [c for c in df.columns if c not in (*keys, *order)]
    row = F.struct(*[F.col(c) for c in (*order, *rest)])
    if keep is not None:
        row = F.when(F.coalesce(keep, F.lit(False)), row)
    best = F.max(row).alias("_row")
    picked = df.groupBy(*keys).agg(best)
    if keep is not None:
        picked = picked.where(F.col("_row").isNotNull())
    return picked.select(*keys, *[f"_row.{c}" for c in (*order, *rest)])
