"""Repeated runs of lines: a suffix array over line numbers, built by prefix doubling.

Suffixes of the line sequences are ranked by their first line, then by twice as
many lines at each round, from the ranks of the round before. Suffixes with one rank at the wanted depth
form an interval whose longest common prefix is at least that deep; overlapping
and adjacent windows of such intervals make up the maximal repeated runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.text import cut


def _rank(suffixes: DataFrame, by: list[str]) -> DataFrame:
    """Replace the columns ``by`` with the rank of their values in order, for values that occur twice or more.

    Only distinct values are sorted, so a very common line is one row there. A suffix with
    values of its own repeats nowhere and is dropped.
    """
    values = suffixes.groupBy(*by).agg(F.count("*").alias("n")).filter("n > 1")
    # Ids rise with the sorted partitions; the checkpoint fixes them.
    ranks = cut(values.drop("n").orderBy(*by).withColumn("place", F.monotonically_increasing_id()))
    return suffixes.join(ranks, by).select("doc_id", "key", "at", "covers", F.col("place").alias("rank"))


def remove_repeated_lines(documents: DataFrame, min_lines: int = 3) -> DataFrame:
    """Delete later copies of every run of ``min_lines`` or more lines that occurs more than once.

    Of every ``min_lines`` lines in a row the copy in the smallest ``doc_id``, and there the first, stays whole, also where a
    later copy of other lines overlaps it: four equal lines become three. Lines are compared whole; lines of white
    space only are no part of a run and stay. Returns the columns of ``documents`` with the remaining lines as
    ``text``, and ``n_lines`` and ``n_removed``.

    Null texts stay null with 0 lines; an empty text has one line. Repeated rows (equal ``doc_id`` and text) count as one
    document and are treated alike. A null ``doc_id`` comes first in order. Columns named ``n_lines`` or
    ``n_removed`` are replaced. An empty table gives no rows, and texts of any length are read whole.
    """
    rows = documents.select(
        F.xxhash64("doc_id", "text").alias("__key"), F.split("text", "\n", -1).alias("__lines"),
        *[c for c in documents.columns if c not in ("text", "n_lines", "n_removed")],
    )
    # Two hashes name a line; blank lines leave no gap in the sequence.
    named = F.expr(
        r"""filter(transform(__lines, (line, i) ->
              if(line rlike '[^\\x20\\x09-\\x0D]', struct(array(i) as covers, xxhash64(line) as a, xxhash64(1, line) as b), null)),
            x -> x is not null)"""
    )
    sequence = rows.select("doc_id", F.col("__key").alias("key"), F.posexplode(named).alias("at", "x")).select("doc_id", "key", "at", "x.*")
    suffixes = cut(_rank(sequence, ["a", "b"]))
    depth = 1
    while depth < min_lines:
        step = min(depth, min_lines - depth)
        ahead = Window.partitionBy("key").orderBy("at").rangeBetween(step, step)
        pairs = (
            suffixes.withColumn("ahead", F.first(F.struct("rank", "covers")).over(ahead)).filter("ahead is not null")
            .select("doc_id", "key", "at", "rank", F.col("ahead.rank").alias("next"), F.array_union("covers", "ahead.covers").alias("covers"))
        )
        suffixes = cut(_rank(pairs, ["rank", "next"]))
        depth += step

    first = suffixes.groupBy("rank").agg(F.min(F.struct("doc_id", "key", "at")).alias("first"))
    copies = suffixes.join(first, "rank").withColumn("kept", F.struct("doc_id", "key", "at").eqNullSafe(F.col("first")))
    lines = {kept: F.flatten(F.collect_list(F.when(F.col("kept") == kept, F.col("covers")))) for kept in (True, False)}
    covered = copies.groupBy(F.col("key").alias("__key")).agg(F.array_except(lines[False], lines[True]).alias("__covered"))
    left = F.expr("transform(array_except(sequence(0, size(__lines) - 1), __covered), i -> __lines[i])")
    text = F.array_join(F.when(F.col("__covered").isNull(), F.col("__lines")).otherwise(left), "\n")
    return rows.join(covered, "__key", "left").select(
        *[text.alias(c) if c == "text" else F.col(c) for c in documents.columns if c not in ("n_lines", "n_removed")],
        F.coalesce(F.size("__lines"), F.lit(0)).alias("n_lines"), F.coalesce(F.size("__covered"), F.lit(0)).alias("n_removed"),
    )
