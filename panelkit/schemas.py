"""Explicit schemas of every table the jobs read or write.

Tables are always read with these schemas: no inference pass over the data,
no footer-merging across files, and a delivery that changes a column type
fails loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, F64, B, TS = StringType(), LongType(), DateType(), DoubleType(), BooleanType(), TimestampNTZType()

# Typed case and death panel, one row per location and report day.
DEATH_PANEL = _schema(
    ("iso_code", S), ("continent", S), ("location", S), ("date", D), ("population", L),
    ("total_cases", L), ("new_cases", L), ("total_deaths", L), ("new_deaths", L),
)

# Vaccination panel as imported: the daily and people counts are still text.
VACCINATION_PANEL = _schema(
    ("location", S), ("iso_code", S), ("date", D), ("total_vaccinations", L),
    ("new_vaccinations", S), ("people_vaccinated", S), ("people_fully_vaccinated", S),
    ("people_vaccinated_per_hundred", F64),
)

# Delivery bookkeeping columns shared by both feeds and their bronze tables.
DELIVERY_FIELDS = (("source_file", S), ("line_no", L), ("batch_id", L), ("arrived_at", TS))

# Data columns of the case feed, all text, in delivery order.
CASE_FEED_COLUMNS = (
    "iso_code", "continent", "location", "date", "population",
    "total_cases", "new_cases", "total_deaths", "new_deaths",
)

# Data columns of the vaccination feed, all text, in delivery order.
VACCINATION_FEED_COLUMNS = (
    "location", "iso_code", "date", "total_vaccinations", "people_vaccinated",
    "people_fully_vaccinated", "new_vaccinations", "people_vaccinated_per_hundred",
)

DELIVERY = _schema(*DELIVERY_FIELDS)
CASE_FEED = _schema(*DELIVERY_FIELDS, *((c, S) for c in CASE_FEED_COLUMNS))
VACCINATION_FEED = _schema(*DELIVERY_FIELDS, *((c, S) for c in VACCINATION_FEED_COLUMNS))

# Landed CSV files, one row per file with its whole text.
LANDED_FILES = _schema(("file_id", L), ("source_file", S), ("arrived_at", TS), ("content", S))

# Curated spellings of location names.
LOCATION_ALIASES = _schema(("alias", S), ("location", S), ("iso_code", S))

# Silver case table; line_no is kept so later deliveries can be merged in.
CASE_SILVER = _schema(
    ("iso_code", S), ("continent", S), ("location", S), ("date", D), ("population", L),
    ("total_cases", L), ("new_cases", L), ("total_deaths", L), ("new_deaths", L),
    ("batch_id", L), ("line_no", L), ("month", S),
)

# Silver vaccination table.
VACCINATION_SILVER = _schema(
    ("location", S), ("iso_code", S), ("date", D), ("total_vaccinations", L),
    ("people_vaccinated", L), ("people_fully_vaccinated", L), ("new_vaccinations", L),
    ("people_vaccinated_per_hundred", F64), ("batch_id", L), ("line_no", L), ("month", S),
)

# Every cleaned row of a silver table's loads, quarantined ones included.
_CLEANING = (("source_file", S), ("raw_location", S), ("raw_date", S), ("reason", S), ("load", S))
CASE_CLEANED = StructType([*CASE_SILVER, *_schema(*_CLEANING)])
VACCINATION_CLEANED = StructType([*VACCINATION_SILVER, *_schema(*_CLEANING)])

# One line per batch of a load: its counts and the report months that the load rebuilt.
LOADS = _schema(
    ("batch_id", L), ("source_file", S), ("rows_in", L), ("rows_rejected", L), ("status", S),
    ("months", ArrayType(S)), ("load", S),
)
