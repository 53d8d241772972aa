"""Repeated passages: words inside any window of text that also stands elsewhere are removed.

1. Every window is assigned to its smallest phrase hash, so equal windows meet
   at equal phrases; neighbouring windows with one phrase form a run.
2. Runs are counted over the corpus. Where a phrase has several surroundings,
   their windows are counted one by one. What occurs twice or more is confirmed.
3. Documents are dealt into blocks. Each block compiles the confirmed passages
   that it holds into an Aho-Corasick automaton and streams its documents
   through it, which locates every occurrence word by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.text import Rolling, Vocabulary, cut, map_batches, word_hashes

KEY_BITS = 1 << 23
PHRASE = 8  # words of the phrase that stands for a window
RUNS = "key bigint, phrase bigint, run bigint, first int, windows int, n bigint"
RESULT = "doc_id bigint, n_words bigint, n_removed bigint, kept string, removed array<struct<first:int,end:int>>"


def _runs(words: np.ndarray, width: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows that share the position of their smallest phrase (the first of equals)."""
    rolling = Rolling(words)
    size = min(PHRASE, width)
    at = np.arange(len(words) - size + 1)
    phrases = rolling.ranges(at, at + size)
    span, low = width - size + 1, at
    reach = 1
    while reach < span:  # position of the minimum of 2, 4, ... phrases
        shift = min(reach, span - reach)
        left, right = low[:-shift], low[shift:]
        low = np.where(phrases[left] <= phrases[right], left, right)
        reach += shift
    starts = np.flatnonzero(np.concatenate(([True], low[1:] != low[:-1])))
    windows = np.diff(np.append(starts, len(low)))
    return {
        "phrase": phrases[low[starts]].view(np.int64),
        "run": rolling.ranges(starts, starts + windows + width - 1).view(np.int64),
        "first": starts.astype(np.int32), "windows": windows.astype(np.int32),
    }


def _find_runs(columns: list[list], width: int, blocks: int) -> Iterator[dict]:
    """The runs of a batch.  Of equal runs one stands for all in its block, so a very common one stays a few rows."""
    parts, keys = [], []
    for key, text in zip(*columns, strict=True):
        words = word_hashes(text)
        if len(words) >= width:
            parts.append(_runs(words, width))
            keys.append(np.full(len(parts[-1]["run"]), key))
    if parts:
        found = {"key": np.concatenate(keys)} | {c: np.concatenate([p[c] for p in parts]) for c in parts[0]}
        in_block = found["run"].view(np.uint64) + (found["key"] % blocks).astype(np.uint64) * np.uint64(Rolling.BASE)
        _, first, n = np.unique(in_block, return_index=True, return_counts=True)
        yield {c: v[first] for c, v in found.items()} | {"n": n}


def _key_bits(rows: DataFrame) -> np.ndarray:
    """A filter of ``KEY_BITS`` bits, whatever the number of rows: the bits of their keys are set."""
    bit = F.pmod("key", F.lit(KEY_BITS)) + 1
    maps = rows.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros((KEY_BITS // 32768, 32768), bool)
    for row in maps.collect():
        out[row.part - 1] = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")
    return np.packbits(out.ravel())


def _with_key_bit(columns: list[list], bits) -> Iterator[dict]:
    """The texts that may be wanted, so that the others aren't shuffled."""
    keys, texts = columns
    chosen = np.flatnonzero(np.unpackbits(bits.value)[np.array(keys) % KEY_BITS]).tolist()
    yield {"key": [keys[i] for i in chosen], "__text": [texts[i] for i in chosen]}


def _window_hashes(columns: list[list], width: int) -> Iterator[dict]:
    for text, runs in zip(*columns, strict=True):
        rolling = Rolling(word_hashes(text))
        sizes = np.array([r["windows"] for r in runs])
        offset = np.concatenate([np.arange(n) for n in sizes])
        first = np.repeat([r["first"] for r in runs], sizes) + offset
        yield {
            "window": rolling.ranges(first, first + width).view(np.int64), "offset": offset,
            "run": np.repeat([r["run"] for r in runs], sizes), "n": np.repeat([r["n"] for r in runs], sizes),
        }


def _remove(documents: pa.Table, passages: pa.Table) -> pa.Table:
    """Locate a block's confirmed passages in its documents and drop the words they cover."""
    ids, keys, texts = (documents[c].to_pylist() for c in ("doc_id", "key", "__text"))
    words = [word_hashes(t) for t in texts]
    row_of = {key: row for row, key in enumerate(keys)}
    found = [words[row_of[k]][a:b] for k, a, b in zip(*(passages[c].to_pylist() for c in ("key", "first", "end")), strict=True)]
    known = Vocabulary(np.concatenate(found)) if found else None
    automaton = ahocorasick.Automaton()  # a character stands for a word
    for passage in found:
        automaton.add_word(_as_text(known.numbers(passage)), len(passage))
    automaton.make_automaton()
    shortest = min(map(len, found), default=0)
    out = {"doc_id": ids, "n_words": [len(w) for w in words], "n_removed": [], "kept": [], "removed": []}
    for text, hashes in zip(texts, words, strict=True):
        edges = np.zeros(len(hashes) + 1, np.int64)
        for start, piece in _pieces(known.numbers(hashes), shortest) if found else ():
            for last, length in automaton.iter(piece):
                edges[start + last + 1 - length] += 1
                edges[start + last + 1] -= 1
        covered = np.cumsum(edges[:-1]) > 0
        spans = np.flatnonzero(np.diff(covered, prepend=False, append=False)).reshape(-1, 2).tolist()
        kept, at, split = [], 0, text.split()
        for a, b in [*spans, [len(split), None]]:
            kept += split[at:a]
            at = b
        out["n_removed"].append(len(split) - len(kept))
        out["kept"].append(b" ".join(kept).decode())
        out["removed"].append([{"first": a, "end": b} for a, b in spans])
    spans = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))
    types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), spans)
    return pa.table({c: pa.array(v, t) for (c, v), t in zip(out.items(), types, strict=True)})


def _pieces(numbers: np.ndarray, shortest: int) -> Iterator[tuple[int, str]]:
    """Stretches of words that passages have, long enough for the shortest passage."""
    for a, b in np.flatnonzero(np.diff(numbers > 0, prepend=False, append=False)).reshape(-1, 2).tolist():
        if b - a >= shortest:
            yield a, _as_text(numbers[a:b])


def _as_text(numbers: np.ndarray) -> str:
    return numbers.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


def remove_repeated_passages(documents: DataFrame, width: int = 35, block_bytes: int = 4_000_000) -> DataFrame:
    """Remove every word covered by a window of ``width`` words whose sequence also starts anywhere else.

    All copies go, the first included, and other places in the same document
    count. Windows are judged on the input, not on what is left. Returns per row
    ``doc_id, n_words, n_removed, kept`` (the remaining words joined by one space) and
    ``removed`` (merged word ranges).

    Null and empty texts have no words; a text shorter than ``width`` keeps all of them.
    Repeated rows are copies of each other. Other columns are ignored.
    An empty table gives no rows, and texts of any length are read whole.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("__text")
    ).withColumn("key", F.xxhash64("doc_id", "__text"))
    size = texts.agg(F.sum(F.length("__text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))

    runs = map_batches(texts.select("key", "__text"), partial(_find_runs, width=width, blocks=blocks), RUNS).persist(StorageLevel.DISK_ONLY)
    counted = runs.groupBy("phrase", "run").agg(F.sum("n").alias("n"), F.min(F.struct("key", "first", "windows")).alias("at"))
    kinds = counted.groupBy("phrase").agg(F.count("*").alias("kinds"), F.sum("n").alias("total"))
    recurring = cut(counted.join(kinds.filter("total > 1"), "phrase").select("run", "n", "at.*", "kinds"))
    whole = recurring.filter("kinds = 1").select("run", F.lit(0).alias("offset"), F.col("windows").alias("length"))

    # Several surroundings of one phrase: count the windows of one example of each.
    mixed = recurring.filter("kinds > 1")
    wanted = documents.sparkSession.sparkContext.broadcast(_key_bits(mixed))
    nearby = map_batches(texts.select("key", "__text"), partial(_with_key_bit, bits=wanted), "key bigint, __text binary")
    examples = mixed.groupBy("key").agg(F.collect_list(F.struct("run", "first", "windows", "n")).alias("runs"))
    windows = cut(
        map_batches(
            nearby.dropDuplicates(["key"]).join(examples, "key").select("__text", "runs"),
            partial(_window_hashes, width=width), "window bigint, offset int, run bigint, n bigint",
        )
    )
    twice = windows.groupBy("window").agg(F.sum("n").alias("n")).filter("n > 1").select("window")
    islands = F.expr("offset - row_number() over (partition by run order by offset)")
    partly = (
        windows.join(twice, "window", "left_semi").select("run", "offset", islands.alias("island"))
        .groupBy("run", "island").agg(F.min("offset").alias("offset"), F.count("*").cast("int").alias("length"))
        .drop("island")
    )

    # One example of each confirmed passage for each block that holds it.
    passages = cut(
        runs.drop("n").join(whole.union(partly), "run")
        .select(F.pmod("key", F.lit(blocks)).alias("block"), "run", "offset", "length", "key", (F.col("first") + F.col("offset")).alias("first"))
        .groupBy("block", "run", "offset", "length").agg(F.min(F.struct("key", "first")).alias("at"))
        .select("block", "at.*", (F.col("at.first") + F.col("length") + (width - 1)).alias("end"))
    )
    runs.unpersist()
    dealt = texts.withColumn("block", F.pmod("key", F.lit(blocks)))
    return dealt.groupBy("block").cogroup(passages.groupBy("block")).applyInArrow(_remove, RESULT)
