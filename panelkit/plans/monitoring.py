"""Analyses for following an epidemic while the reports still come in.

They compare places that report on different days: the latest value of each counts,
carried forward.  Each place's series becomes a series of changes first, so sums over
places are running totals over one row per area and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit import defaults
from panelkit.functions.ratios import pct
from panelkit.operators.panel import filter_countries
from panelkit.operators.quality import flag_case_rows
from panelkit.operators.series import spread_series, step_changes
from panelkit.plans.analyses import with_coverage
from panelkit.plans.joined import as_count

WORLD = "World"


def regional_vaccination_progress(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """People vaccinated in each continent and the world (continent NULL), by day.

    A country counts with its last published value.  Its continent and population are
    the largest that the case panel gives; countries without a population are left out.
    """
    countries = filter_countries(cases).groupBy("location").agg(F.max("continent").alias("continent"), F.max("population").alias("population"))
    countries = countries.where("population != 0").withColumn("continent", F.explode(F.array("continent", F.lit(None))))
    people = ["people_vaccinated", "people_fully_vaccinated"]
    daily = vaccinations.groupBy("location", "date").agg(*[F.max(as_count(vaccinations, c)).alias(c) for c in people])
    changes = step_changes(daily, ["location"], people).join(countries.drop("population"), "location")
    days = changes.groupBy("continent", "date").agg(*[F.sum(c).alias(c) for c in people])
    so_far = Window.partitionBy("continent").orderBy("date")
    totals = days.withColumns({c: F.sum(c).over(so_far) for c in people})
    populations = countries.groupBy(F.col("continent").alias("_continent")).agg(F.sum("population").alias("population"))
    return totals.join(populations, F.col("continent").eqNullSafe(F.col("_continent"))).select(
        "continent", "date", *people, "population",
        pct("people_vaccinated", "population").alias("pct_one_dose"),
        pct("people_fully_vaccinated", "population").alias("pct_full"),
    )


def reconcile_area_totals(cases: DataFrame) -> DataFrame:
    """The published totals of the world and the continents beside the sum of their countries, by day.

    A country counts with its last published total.
    """
    totals = {"cases": "total_cases", "deaths": "total_deaths"}
    reported = cases.select("continent", "location", "date", *[F.col(c).alias(name) for name, c in totals.items()])
    members = reported.where("continent is not null").withColumn("area", F.explode(F.array_distinct(F.array("continent", F.lit(WORLD)))))
    members = members.groupBy("area", "location", "date").agg(*[F.max(name).alias(name) for name in totals])
    members = step_changes(members, ["area", "location"], list(totals))
    published = reported.where("continent is null").groupBy(F.col("location").alias("area"), "date").agg(
        *[F.max(name).alias(f"published_{name}") for name in totals], F.lit(True).alias("published")
    )
    areas = reported.select(F.explode(F.array("continent", F.lit(WORLD))).alias("area")).distinct()
    changes = members.groupBy("area", "date").agg(*[F.sum(name).alias(name) for name in totals])
    days = published.join(areas, "area", "left_semi").join(changes, ["area", "date"], "full")
    so_far = Window.partitionBy("area").orderBy("date")
    both = days.withColumns({f"member_{name}": F.sum(name).over(so_far) for name in totals}).where("published")
    columns = [(f"published_{name}", f"member_{name}", f"{name}_gap") for name in totals]
    return both.select("area", "date", *[c for p, m, gap in columns for c in (p, m, (F.col(p) - F.col(m)).alias(gap))])


def case_waves(cases: DataFrame, vaccinations: DataFrame, per_100k: int = 70, gap_days: int = 14) -> DataFrame:
    """Every country's waves of infection, from its first to its last day of high incidence.

    A reported day is high when the cases of the seven days up to it reach ``per_100k``
    in 100,000 people; high days at most ``gap_days`` apart belong to one wave.  The case
    rows are counted first, to deal the series to enough tasks.
    """
    countries = filter_countries(cases)
    days = countries.groupBy("location", "date").agg(
        F.max("new_cases").alias("cases"), F.max("new_deaths").alias("deaths"), F.max("population").alias("_population")
    )
    days = spread_series(days, cases.count())
    place = Window.partitionBy("location")
    series = place.orderBy(F.unix_date("date"))
    exact = "decimal(20,0)"
    week = days.withColumns({
        "_week": F.sum("cases").over(series.rangeBetween(-6, 0)),
        "_population": F.max("_population").over(place),
    }).where("_population != 0")
    high = F.col("_week").cast(exact) * 100_000 >= F.col("_population").cast(exact) * per_100k
    before = series.rowsBetween(Window.unboundedPreceding, -1)
    marked = week.withColumn("_high", F.when(high, F.col("date")))
    starts = F.col("_high").isNotNull() & F.coalesce(F.datediff("date", F.last("_high", ignorenulls=True).over(before)) > gap_days, F.lit(True))
    waves = marked.withColumn("_starts", starts.cast("int")).withColumn("wave", F.sum("_starts").over(series).cast("int"))
    last_day = F.max("_high").over(Window.partitionBy("location", "wave"))
    spans = waves.where("wave > 0").withColumn("_last", last_day).where("date <= _last").groupBy("location", "wave").agg(
        F.min("_high").alias("first_day"),
        F.max("_high").alias("last_day"),
        F.max(F.when(F.col("_high").isNotNull(), F.struct("_week", (-F.unix_date("date")).alias("_early"), "date"))).alias("_peak"),
        F.sum("cases").alias("cases"),
        F.sum("deaths").alias("deaths"),
    )
    peaks = with_coverage(spans.withColumn("date", F.col("_peak.date")), vaccinations)
    return peaks.select(
        "location", "wave", "first_day", "last_day", F.col("date").alias("peak_day"), "cases", "deaths",
        pct("deaths", "cases").alias("death_pct"), F.col("coverage").alias("pct_vaccinated"),
    )


def nowcast_cases(feed: DataFrame, aliases: DataFrame, horizon: int = 28) -> DataFrame:
    """The expected final daily cases of the last ``horizon`` days, from how earlier days filled up.

    A day's cases as known after so many days are those of its latest delivery by then.
    ``share_known`` is their sum over the location's earlier days, as a share of what was
    known after ``horizon`` days.  Deliveries are first reduced to one row per day and arrival
    day, and the shares to one row per location.
    """
    today = F.lit(feed.agg(F.max(F.to_date("arrived_at"))).first()[0]).cast("date")
    counts = defaults.CASE_COUNT_COLUMNS
    rows = flag_case_rows(feed, aliases, counts).withColumn("_arrived", F.to_date("arrived_at"))
    delivered = F.when(F.col("reason").isNull(), F.struct("batch_id", "line_no", *counts))
    versions = rows.groupBy("location", "report_date", "_arrived").agg(F.max(delivered).alias("_row")).where("_row is not null")
    day = Window.partitionBy("location", "report_date").orderBy("_arrived")
    known = versions.withColumn("new_cases", F.max("_row").over(day)["new_cases"]).select(
        "location", "report_date",
        F.datediff(today, "report_date").alias("age"),
        "new_cases",
        (F.coalesce("new_cases", F.lit(0)) - F.coalesce(F.lag("new_cases").over(day), F.lit(0))).alias("_change"),
        F.datediff("_arrived", "report_date").alias("_delay"),
        F.lead("_arrived").over(day).isNull().alias("_now"),
    )
    after = [F.sum(F.when(F.col("_delay") <= days, F.col("_change"))) for days in range(horizon + 1)]
    filled = known.where(F.col("age") >= horizon).groupBy("location").agg(F.array(*after).alias("_after"))
    latest = known.where(F.col("_now") & F.col("age").between(0, horizon - 1)).join(filled, "location", "left")
    part, whole = F.get("_after", F.col("age")), F.get("_after", F.lit(horizon))
    share = F.when((part > 0) & (whole > 0), part / whole)
    return latest.select(
        "location", "report_date", "age", "new_cases",
        share.alias("share_known"), (F.col("new_cases") / share).alias("expected_cases"),
    )
