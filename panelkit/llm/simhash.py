"""SimHash near-duplicates, found by the generalised pigeonhole principle.

Two 64-bit fingerprints within ``d`` bits, cut into parts with thresholds
``t_i`` that add up to ``d + 1 - parts``, differ in at most ``t_i`` bits in some
part ``i`` (a threshold of -1 leaves a part out). Correlated bits are grouped into one
part, and the thresholds follow from the estimated number of candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.components import connected_components
from panelkit.llm.text import cut, map_batches, utf8

BITS = 64
ROW_COST, PAIR_COST = 2e-6, 4e-9  # seconds for shuffling a signature and for comparing a pair


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Bits set in over half of the 64-bit hashes of the lower-cased word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    first, last = starts[: len(words) - size + 1].tolist(), (ends[size - 1 :] - 1).tolist()
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(first, last, strict=True)], np.uint64)
    counts = np.zeros(BITS, np.int64)
    for block in np.array_split(hashes, len(hashes) // 65536 + 1):
        counts += np.unpackbits(block.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes())


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def _fingerprints(columns: list[list], shingle_words: int) -> Iterator[dict]:
    ids, texts = columns
    yield {"doc_id": ids, "fp": [_signed(fingerprint(t, shingle_words)) for t in texts]}


def _bit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair of bits is set together, over a task's fingerprints."""
    total = np.zeros((BITS, BITS))
    for batch in batches:
        values = batch.column(0).to_numpy()
        for block in np.array_split(values, len(values) // 65536 + 1):
            bits = np.unpackbits(block.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32)
            total += bits.T @ bits
    pairs = np.arange(BITS * BITS, dtype=np.int32)
    yield pa.RecordBatch.from_pydict({"pair": pairs, "n": total.ravel().astype(np.int64)})


def plan_masks(together: np.ndarray, n: int, distance: int) -> list[int]:
    """Bit masks to group fingerprints by, so that all pairs within ``distance`` bits share a masked value.

    For each number of parts, dynamic programming shares the thresholds out to
    the parts at the least estimated cost of signatures and candidates; the
    cheapest division wins. The choice affects the cost only, never the result.
    """
    p = np.diag(together) / n
    cov = together / n - np.outer(p, p)
    spread = np.sqrt(np.maximum(np.diag(cov), 1e-9))
    alike = np.abs(cov / np.outer(spread, spread))
    best = (math.inf, [])
    for parts in range(1, distance + 2):
        groups = _correlated_groups(alike, parts)
        reach = {(0, 0): (0.0, [])}  # (parts used, thresholds + 1 spent) -> cost, thresholds
        for k, group in enumerate(groups):
            chances = _difference_chances(p[group], alike[np.ix_(group, group)])
            for spent in range(distance + 2):
                if (k, spent) not in reach:
                    continue
                cost, chosen = reach[k, spent]
                for t in range(-1, min(distance - spent, len(group) - 1) + 1):
                    w = len(group)
                    near = sum(chances[d] * math.comb(w - d, t - d) for d in range(t + 1))
                    here = cost + (math.comb(w, t) * n * ROW_COST + n * n / 2 * near * PAIR_COST if t >= 0 else 0)
                    key = (k + 1, spent + t + 1)
                    if key not in reach or here < reach[key][0]:
                        reach[key] = (here, [*chosen, t])
        if (parts, distance + 1) in reach and reach[parts, distance + 1][0] < best[0]:
            cost, chosen = reach[parts, distance + 1]
            best = (cost, [(g, t) for g, t in zip(groups, chosen, strict=True) if t >= 0])
    masks = []
    for group, t in best[1]:
        for left_out in combinations(group, t):
            masks.append(sum(1 << (BITS - 1 - b) for b in group if b not in left_out))
    return masks


def _correlated_groups(alike: np.ndarray, parts: int) -> list[list[int]]:
    """Groups of nearly equal size, each grown from one bit by the bits most correlated with it."""
    free, groups = set(range(BITS)), []
    for k in range(parts):
        size = (BITS - sum(map(len, groups))) // (parts - k)
        group = [max(free, key=lambda b: (sum(alike[b, c] for c in free), -b))]
        free.discard(group[0])
        while len(group) < size:
            group.append(max(free, key=lambda b: (sum(alike[b, c] for c in group), -b)))
            free.discard(group[-1])
        groups.append(group)
    return groups


def _difference_chances(p: np.ndarray, alike: np.ndarray) -> np.ndarray:
    """Chance that two fingerprints differ in 0, 1, ... of these bits; correlated bits count as fewer bits."""
    weight = len(p) / max((alike**2).sum(), len(p) / BITS)
    out = np.ones(1)
    for same in (p**2 + (1 - p) ** 2) ** weight:
        out = np.convolve(out, [same, 1 - same])
    return out


class _Forest(dict):
    """Union-find over the documents of a few groups."""

    def root(self, x: int) -> int:
        while (up := self.setdefault(x, x)) != x:
            self[x] = x = self[up]
        return x

    def join(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        self[max(a, b)] = min(a, b)
        return a != b


def _links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links that connect whatever is within ``distance`` bits in each group of equal keys.

    Rows arrive sorted by key. A group's links form a forest, so their number
    stays below its number of fingerprints.
    """
    rest = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.concatenate((rest, np.stack([c.to_numpy() for c in batch.columns])), axis=1)
        whole = int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
        rest = rows[:, whole:]
        if whole:
            yield _group_links(rows[:, :whole], distance)
    if rest.shape[1]:
        yield _group_links(rest, distance)


def _group_links(rows: np.ndarray, distance: int, small: int = 32) -> pa.RecordBatch:
    key, fp, doc = rows
    starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    sizes = np.diff(np.append(starts, len(key)))
    size_of = np.repeat(sizes, sizes)
    forest, links = _Forest(), []
    for gap in range(1, small):
        i = np.flatnonzero((size_of[:-gap] <= small) & (key[:-gap] == key[gap:])) if gap < len(key) else []
        if not len(i):
            break
        near = i[np.bitwise_count((fp[i] ^ fp[i + gap]).view(np.uint64)) <= distance]
        links += [(a, b) for a, b in zip(doc[near].tolist(), doc[near + gap].tolist(), strict=True) if forest.join(a, b)]
    for g in np.flatnonzero(sizes > small):
        at = slice(starts[g], starts[g] + sizes[g])
        links += [(a, b) for a, b in _ball_links(fp[at], doc[at], distance) if forest.join(a, b)]
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])


def _ball_links(fp: np.ndarray, doc: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links of a large group without comparing all its pairs.

    Balls around pivots take in the fingerprints within ``distance`` of them, so members of
    one ball need no comparison. Two balls can only touch if their pivots are
    within three distances, and are compared only while not yet connected.
    """
    fp = fp.view(np.uint64)
    ball = np.full(len(fp), -1)
    pivots: list[int] = []
    joined = _Forest()
    for i in range(len(fp)):
        if ball[i] >= 0:
            continue
        near = np.flatnonzero(np.bitwise_count(fp ^ fp[i]) <= distance)
        for j in near[ball[near] >= 0].tolist():
            if joined.join(int(ball[j]), len(pivots)):
                yield int(doc[i]), int(doc[j])
        fresh = near[ball[near] < 0]
        ball[fresh] = len(pivots)
        yield from ((int(doc[i]), d) for d in doc[fresh].tolist() if d != doc[i])
        pivots.append(i)
    members = np.argsort(ball, kind="stable")
    edges = np.searchsorted(ball[members], np.arange(len(pivots) + 1))
    centres = fp[pivots]
    for k in range(len(pivots)):
        close = np.flatnonzero(np.bitwise_count(centres[k + 1 :] ^ centres[k]) <= 3 * distance) + k + 1
        mine = members[edges[k] : edges[k + 1]]
        for other in close.tolist():
            if joined.root(k) == joined.root(other):
                continue
            theirs = members[edges[other] : edges[other + 1]]
            for i in mine.tolist():
                near = np.flatnonzero(np.bitwise_count(fp[theirs] ^ fp[i]) <= distance)
                if len(near):
                    joined.join(k, other)
                    yield int(doc[i]), int(doc[theirs[near[0]]])
                    break


def find_near_duplicates(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most ``max_distance`` bits.

    Returns ``doc_id, fp, component_id``: the fingerprint as a signed 64-bit
    number and the smallest ``doc_id`` reachable. Equal fingerprints are compared once,
    however many documents share them, and each group yields a forest of links
    rather than its pairs.

    A text of fewer than ``shingle_words`` words is one shingle; null and empty texts have
    fingerprint 0 and link like any other. Repeated rows stay. A document with a null ``doc_id`` counts for no one
    else's group. Other columns are ignored. An empty table gives no rows, and texts of any length are read whole.
    """
    texts = utf8(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), "doc_id", "text")
    prints = cut(map_batches(texts, partial(_fingerprints, shingle_words=shingle_words), "doc_id bigint, fp bigint"))
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("doc")).filter("doc is not null")
    counted = distinct.select("fp").mapInArrow(_bit_counts, "pair int, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    together = np.zeros(BITS * BITS)
    for row in counted.collect():  # 64 x 64 numbers at any size
        together[row.pair] = row.n
    n = max(1, distinct.count())
    masks = plan_masks(together.reshape(BITS, BITS), n, max_distance)
    keys = F.array(*[F.xxhash64(F.lit(k), F.col("fp").bitwiseAND(F.lit(_signed(m)))) for k, m in enumerate(masks)])
    signatures = distinct.select(F.explode(keys).alias("key"), "fp", "doc")
    links = (
        signatures.repartition("key").sortWithinPartitions("key")
        .mapInArrow(partial(_links, distance=max_distance), "a bigint, b bigint")
    )
    groups = connected_components(links)
    named = distinct.join(groups, distinct.doc == groups.node, "left").select(
        "fp", F.coalesce("component", "doc").alias("component_id")
    )
    return prints.join(named, "fp", "left").select("doc_id", "fp", "component_id")
