"""Quality rules: robust multivariate outliers by the minimum covariance determinant.

Each language and source has its own centre and covariance, estimated from the
three quarters of its documents that lie closest together; small groups lean on
the covariance within all groups. Documents too far from the centre in
Mahalanobis distance are rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.text import Rolling, cut, map_batches, word_hashes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks")
_OTHER_THAN = {
    "n_symbols": bytes(set(range(256)) - set(b"#*$%&|<>")),
    "n_upper": bytes(set(range(256)) - set(range(65, 91))),
    "n_marks": bytes(set(range(256)) - set(b"!?")),
    "word_chars": bytes([*b"\t\n\v\f\r ", *range(0x80, 0xC0)]),  # continuation bytes start no character
}
# Usual spread of each transformed statistic: mean word length (log), then square roots of
# symbols, repeated words, upper-case letters and exclamation marks per word or character.
# It starts the search, and stands in for a statistic that is 0 in a group's texts.
SPREAD = np.array([0.12, 0.1, 0.15, 0.12, 0.15])
DIMS = len(SPREAD)
PRIOR_ROWS = 50
LEAST_SPREAD = 0.01  # keeps constant statistics usable
MOST_SENT = 100_000  # groups whose models are broadcast, of about 300 bytes each; more are joined by a shuffle


def text_counts(text: bytes) -> tuple[int, ...]:
    """The counts of ``COUNTS`` over a whole text."""
    hashes = word_hashes(text)
    repeated = 0
    if len(hashes) >= 3:
        at = np.arange(len(hashes) - 2)
        windows = Rolling(hashes).ranges(at, at + 3)
        order = np.argsort(windows)
        same = windows[order][1:] == windows[order][:-1]
        if same.any():
            edges = np.zeros(len(hashes) + 1, np.int64)
            starts = np.unique(np.concatenate((order[1:][same], order[:-1][same])))
            edges[starts] += 1
            edges[starts + 3] -= 1
            repeated = int((np.cumsum(edges) > 0).sum())
    lines = [line for line in text.split(b"\n") if line.strip()]
    left = {name: len(text.translate(None, other)) for name, other in _OTHER_THAN.items()}
    return (
        len(hashes), left["word_chars"], left["n_symbols"], len(lines) - len(set(lines)), repeated, left["n_upper"], left["n_marks"],
    )


def _counts(columns: list[list]) -> Iterator[dict]:
    ids, texts, langs, sources = columns
    counted = zip(*map(text_counts, texts), strict=True)
    yield {"doc_id": ids, "lang": langs, "source": sources} | dict(zip(COUNTS, counted, strict=True))


def _transformed() -> Column:
    n, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return F.array(
        F.log(chars / n), F.sqrt(F.col("n_symbols") / n), F.sqrt(F.col("n_repeat_words") / n),
        F.sqrt(F.col("n_upper") / chars), F.sqrt(F.col("n_marks") / n),
    )


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from ``centre`` under ``inverse`` (row by row)."""
    gap = [F.col("x")[i] - F.col("centre")[i] for i in range(DIMS)]
    return sum((F.col("inverse")[i * DIMS + j] * gap[i] * gap[j] for i in range(DIMS) for j in range(DIMS)), F.lit(0.0))


def _kept_variance(core: float) -> float:
    """How much of its variance normal data keeps when only the share ``core`` nearest to the centre is left."""
    def below(x: float) -> tuple[float, float]:
        """Chi-squared distribution with DIMS and DIMS + 2 degrees of freedom."""
        tail = math.sqrt(2 * x / math.pi) * math.exp(-x / 2)
        five = math.erf(math.sqrt(x / 2)) - tail * (1 + x / 3)
        return five, five - tail * x * x / 15

    low, high = 0.0, 100.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle)[0] < core else (low, middle)
    return below(high)[1] / core


def _within(sums: DataFrame) -> np.ndarray:
    """Covariance within the groups, pooled over all of them."""
    scatter = [F.sum(F.col("products")[i * DIMS + j] - F.col("sums")[i] * F.col("sums")[j] / F.col("n")) for i in range(DIMS) for j in range(DIMS)]
    total = sums.agg(F.sum(F.col("n") - 1).alias("n"), F.array(*scatter).alias("scatter")).first()
    return np.array(total.scatter if total.n else [0.0] * DIMS**2).reshape(DIMS, DIMS) / (total.n or 1)


def _models(columns: list[list], within: np.ndarray, kept: float) -> Iterator[dict]:
    """Centre and inverse covariance of each group from its sums.

    The covariance ``within`` all groups counts like ``PRIOR_ROWS`` documents, so it matters less the larger a
    group is. Texts in which a statistic is 0 don't tell how much it varies: the usual spread is added by their share.
    """
    langs, sources, counts, sums, products, zeros = columns
    out = {"lang": langs, "source": sources, "centre": [], "inverse": []}
    for n, s, p, z in zip(counts, sums, products, zeros, strict=True):
        centre = np.array(s) / n
        cov = np.array(p).reshape(DIMS, DIMS) / n - np.outer(centre, centre)
        cov = (n * cov + PRIOR_ROWS * within) / (n + PRIOR_ROWS) / kept
        cov += np.diag(LEAST_SPREAD**2 + np.array(z) / n * SPREAD**2)
        out["centre"].append(centre)
        out["inverse"].append(np.linalg.inv(cov).ravel())
    yield out


def find_outliers(documents: DataFrame, core: float = 0.75, steps: int = 4, cutoff: float = 20.5) -> DataFrame:
    """Measure every whole text and reject outliers of its language and source.

    Starting from medians, each of ``steps`` concentration steps takes the share ``core`` of a
    group's documents nearest to its centre and estimates centre and covariance anew from them;
    every step is a grouped sum over all documents, so no group meets in one task. Returns
    ``doc_id``, the counts, ``distance`` (squared) and ``outlier`` (``distance`` above ``cutoff``, by default the 99.9 % point of
    the chi-squared distribution with as many degrees of freedom as statistics).

    Null and empty texts count zero words, have no distance and are no outliers. A null language or source is a group like any other.
    Repeated rows stay and count as often as they occur. An empty table gives no rows.
    """
    rows = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("__text"),
        *(F.coalesce(F.concat(F.lit("="), c), F.lit("")).alias(c) for c in ("lang", "source")),
    )
    schema = "doc_id bigint, lang string, source string, " + ", ".join(f"{c} bigint" for c in COUNTS)
    measured = cut(map_batches(rows, _counts, schema).withColumn("x", _transformed()))
    group = ["lang", "source"]
    # Texts without words say nothing about how texts of a group look.
    with_words = measured.filter("n_words > 0").select(*group, "x")
    medians = F.array(*[F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(DIMS)])
    start = F.array(*[F.lit(float(v)) for v in np.diag(1 / SPREAD**2).ravel()])
    models = cut(with_words.groupBy(*group).agg(medians.alias("centre")).withColumn("inverse", start))
    # A group may hold a third of the documents, so these shouldn't meet in one task.
    sent = F.broadcast if models.count() <= MOST_SENT else lambda groups: groups
    for _ in range(steps):
        placed = with_words.join(sent(models), group).select(*group, "x", _distance().alias("d"))
        near = placed.groupBy(*group).agg(F.percentile_approx("d", core, 1000).alias("most"))
        sums = cut(
            placed.join(sent(near), group).filter("d <= most").groupBy(*group)
            .agg(
                F.count("*").alias("n"), F.array(*[F.sum(F.col("x")[i]) for i in range(DIMS)]).alias("sums"),
                F.array(*[F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(DIMS) for j in range(DIMS)]).alias("products"),
                F.array(*[F.count_if(F.col("x")[i] == 0) for i in range(DIMS)]).alias("zeros"),
            )
        )
        estimate = partial(_models, within=_within(sums), kept=_kept_variance(core))
        models = cut(map_batches(sums, estimate, "lang string, source string, centre array<double>, inverse array<double>"))
    distance = F.when(F.col("n_words") > 0, _distance())
    return measured.join(sent(models), group, "left").select(
        "doc_id", *COUNTS, distance.alias("distance"), F.coalesce(distance > cutoff, F.lit(False)).alias("outlier")
    )
