"""Benchmark decontamination: test phrases located in the corpus by FM-index.

Each shard of documents gets an FM-index over its words: a suffix array, its
Burrows-Wheeler transform in a wavelet matrix, and sampled suffix positions. All
phrases are searched backwards at once, and their occurrences become the spans
of words to remove.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.text import Vocabulary, alnum, cut, map_batches, utf8, word_hashes

FOUND = "doc_id bigint, n_words bigint, spans array<struct<first:int,end:int>>, phrases array<bigint>"


def _windows(columns: list[list], width: int) -> Iterator[dict]:
    """The windows of ``width`` words of each test item, as word hashes; a shorter item is one window."""
    items, windows = [], []
    for item, text in zip(*columns, strict=True):
        hashes = word_hashes(alnum(text))
        found = {hashes[i : i + width].tobytes() for i in range(max(1, len(hashes) - width + 1) if len(hashes) else 0)}
        items += [item] * len(found)
        windows += found
    yield {"item": items, "window": windows}


class Phrases:
    """Distinct windows of the test items as word numbers, each with an id."""

    def __init__(self, ids: list[int], windows: list[bytes]):
        words = [np.frombuffer(window, np.uint64) for window in windows]
        self.known = Vocabulary(np.concatenate([np.zeros(0, np.uint64), *words]))
        self.ids = np.array(ids, np.int64)
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.symbols = np.zeros((len(words), int(self.lengths.max(initial=0))), np.int64)  # right-aligned
        inside = np.arange(self.symbols.shape[1]) >= self.symbols.shape[1] - self.lengths[:, None]
        self.symbols[inside] = self.numbers(np.concatenate([np.zeros(0, np.uint64), *words]))

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """0 ends an index and 1 separates its texts, as unknown words do; known words start at 2."""
        return self.known.numbers(hashes) + 1


class FMIndex:
    """FM-index of a text of word numbers in which 1 separates independent pieces.

    Searches never cross a separator. Every ``SAMPLE``-th position and the start
    of every piece keep their place in the text.
    """

    SAMPLE = 16

    def __init__(self, text: np.ndarray):
        self.text = text = np.append(text, 0)
        order = _suffix_array(text)
        self.last = text[order - 1]
        first = np.bincount(text, minlength=int(text.max()) + 2)
        self.starts = np.concatenate(([0], np.cumsum(first)))
        marked = (order % self.SAMPLE == 0) | (self.last <= 1)
        self.place = np.where(marked, order, -1)
        self.levels: list[tuple[int, np.ndarray, int]] = []
        symbols = self.last
        for bit in reversed(range(max(1, int(text.max()).bit_length()))):
            ones = (symbols >> bit) & 1
            counts = np.concatenate(([0], np.cumsum(ones, dtype=np.int32)))
            self.levels.append((bit, counts, len(symbols) - int(counts[-1])))
            symbols = np.concatenate((symbols[ones == 0], symbols[ones == 1]))

    def step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Row of the first suffix that puts ``symbol`` before a suffix at or after ``row``."""
        low = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            up = (symbol >> bit) & 1 == 1
            low = np.where(up, zeros + ones[low], low - ones[low])
            row = np.where(up, zeros + ones[row], row - ones[row])
        return self.starts[symbol] + row - low

    def locate(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """Phrase numbers and text positions of all occurrences."""
        alive = np.flatnonzero((phrases.symbols < len(self.starts) - 1).all(axis=1))
        low, high = np.zeros(len(alive), np.int64), np.full(len(alive), len(self.text), np.int64)
        for column in reversed(range(phrases.symbols.shape[1])):
            symbol = phrases.symbols[alive, column]
            used = symbol > 0
            low[used], high[used] = self.step(symbol[used], low[used]), self.step(symbol[used], high[used])
            found = low < high
            alive, low, high = alive[found], low[found], high[found]
        counts = high - low
        phrase = np.repeat(alive, counts)
        row = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(len(phrase))
        walked = np.zeros(len(row), np.int64)
        while len(todo := np.flatnonzero(self.place[row] < 0)):
            row[todo] = self.step(self.last[row[todo]], row[todo])
            walked[todo] += 1
        return phrase, self.place[row] + walked


def _suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffix order by prefix doubling; a piece's suffixes end at its separator, told apart by position."""
    n = len(text)
    ends = text <= 1
    rank = np.where(ends, 0, text + n)
    rank[ends] = np.arange(int(ends.sum()))[::-1]  # the final 0 sorts first
    order = np.argsort(rank, kind="stable")
    width = 1
    while True:
        new = np.empty(n, np.int64)
        ranked = rank[order]
        new[order] = np.cumsum(np.concatenate(([0], ranked[1:] != ranked[:-1])))
        if new[order[-1]] == n - 1:
            return order
        rank = new * n
        rank[:-width] += new[width:]
        order = np.argsort(rank, kind="stable")
        width *= 2


def find_phrases(columns: list[list], phrases, shard_words: int) -> Iterator[dict]:
    """Search the documents of one batch, in shards of about ``shard_words`` words."""
    found: Phrases = phrases.value
    ids, words, size = [], [], 0
    for doc_id, text in zip(*columns, strict=True):
        ids.append(doc_id)
        words.append(found.numbers(word_hashes(alnum(text))))
        size += len(words[-1])
        if size >= shard_words:
            yield _search_shard(ids, words, found)
            ids, words, size = [], [], 0
    if ids:
        yield _search_shard(ids, words, found)


def _search_shard(ids: list, words: list[np.ndarray], phrases: Phrases) -> dict:
    lengths = np.array([len(w) for w in words])
    text = np.concatenate([np.append(w, 1) for w in words])  # a separator after each document
    starts = np.cumsum(lengths + 1) - lengths - 1
    spans: list[list] = [[] for _ in ids]
    known: list[set] = [set() for _ in ids]
    shortest = int(phrases.lengths.min()) if len(phrases.lengths) else 0
    # A word that no phrase has separates pieces; a piece shorter than every phrase can't hold one.
    breaks = np.flatnonzero(text == 1)
    pieces = np.diff(breaks, prepend=-1) - 1
    keep = np.repeat(pieces >= max(1, shortest), pieces + 1)
    places = np.flatnonzero(keep)
    if shortest and len(places):
        phrase, at = FMIndex(text[places]).locate(phrases)
        first = places[at]
        doc = np.searchsorted(starts, first, "right") - 1
        for d, p in set(zip(doc.tolist(), phrase.tolist(), strict=True)):
            known[d].add(int(phrases.ids[p]))
        end = first + phrases.lengths[phrase]
        covered = np.cumsum(np.bincount(first, minlength=len(text) + 1) - np.bincount(end, minlength=len(text) + 1)) > 0
        edges = np.flatnonzero(np.diff(covered, prepend=False, append=False))
        for a, b in edges.reshape(-1, 2).tolist():
            d = int(np.searchsorted(starts, a, "right")) - 1
            spans[d].append({"first": a - int(starts[d]), "end": b - int(starts[d])})
    return {"doc_id": ids, "n_words": lengths, "spans": spans, "phrases": [sorted(x) for x in known]}


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, width: int = 13, share: float = 0.05,
    shard_words: int = 1_000_000, block_bytes: int = 16_000_000,
) -> DataFrame:
    """Locate every ``width``-word phrase of the benchmark items in the documents.

    Returns one row per ``doc_id``: ``n_words``, ``n_hit`` (words inside any
    occurrence), ``spans`` (merged word ranges to remove), ``items`` (sorted ids
    of the items found) and ``contaminated`` (the hit words are at least
    ``share`` of the document).

    The distinct phrases are dealt to blocks of about ``block_bytes`` (8 a word), each of
    which is sent to the tasks and searched for in all documents, so the data
    sent at once is bounded whatever the benchmark's size, and however often an item is repeated.

    Null and empty texts have no words and are clean. An item without words is
    never found; one without an id marks words but isn't listed. Rows sharing a
    ``doc_id`` are one document. Other columns are ignored. Without documents there are no rows, without a benchmark
    all are clean. Texts of any length are read whole.
    """
    spark = documents.sparkSession
    tests = benchmark.select(F.col("item_id").cast("string").alias("item"), F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    windows = cut(map_batches(tests, partial(_windows, width=width), "item string, window binary").withColumn("phrase", F.xxhash64("window")).distinct())
    distinct = windows.groupBy("phrase").agg(F.min("window").alias("window"))
    blocks = max(1, math.ceil((distinct.agg(F.sum(F.length("window"))).first()[0] or 0) / block_bytes))
    texts = utf8(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), "doc_id", "text")
    parts = None
    for block in range(blocks):
        rows = distinct.filter(F.pmod(F.xxhash64("phrase"), F.lit(blocks)) == block).collect()
        phrases = spark.sparkContext.broadcast(Phrases([r.phrase for r in rows], [bytes(r.window) for r in rows]))
        part = map_batches(texts, partial(find_phrases, phrases=phrases, shard_words=shard_words), FOUND)
        parts = part if parts is None else parts.union(part)
    found = parts.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("phrases"))).alias("phrases"),
    )
    spans = F.expr(
        """aggregate(spans, cast(array() as array<struct<first:int,end:int>>), (done, s) ->
             case when size(done) > 0 and s.first <= element_at(done, -1).end
                  then concat(slice(done, 1, size(done) - 1),
                              array(named_struct('first', element_at(done, -1).first,
                                                 'end', greatest(element_at(done, -1).end, s.end))))
                  else concat(done, array(s)) end)"""
    )
    hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.first)")
    found = cut(found.withColumn("spans", spans).withColumn("n_hit", hit))
    # The documents' phrases are named by their items only here, so that no list of items goes through the driver.
    named = found.select(F.col("doc_id").alias("_doc"), F.explode("phrases").alias("phrase")).join(windows.filter("item is not null"), "phrase")
    named = named.groupBy("_doc").agg(F.array_sort(F.collect_set("item")).alias("_items"))
    return found.join(named, F.col("doc_id").eqNullSafe(F.col("_doc")), "left").select(
        "doc_id", "n_words", "spans", F.coalesce("_items", F.array().cast("array<string>")).alias("items"), "n_hit",
        ((F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(share).cast("decimal(9,6)") * F.col("n_words"))).alias("contaminated"),
    )
