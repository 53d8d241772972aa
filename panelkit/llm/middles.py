"""Fill-in-the-middle training texts: a document's lines cut in three, with the middle moved to the end.

Where a line ends is looked up in a learned rank index.  Over the texts of a block
it maps the number of a line to the place where the line ends: straight segments
predict it within a bound, and small stored residuals make it exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

MARKS = ("<P>", "<S>", "<M>")
_SCHEMA = pa.schema({
    "doc_id": pa.int64(), "n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.string(),
})
_BLOCK_BYTES = 1 << 24


class RankIndex:
    """A growing sequence of offsets as straight segments with residuals of at most ``error`` (and rounding)."""

    def __init__(self, offsets: np.ndarray, error: int = 120):
        starts, slopes, at = [], [], 0
        while at < len(offsets):
            end, slope = _longest_segment(offsets, at, error)
            starts.append(at)
            slopes.append(slope)
            at = end
        self.starts, self.slopes = np.array(starts, np.int64), np.array(slopes)
        self.bases = offsets[self.starts]
        self.residuals = (offsets - self._predict(np.arange(len(offsets)))).astype(np.int16)

    def _predict(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.starts, ranks, "right") - 1
        return self.bases[segment] + np.rint(self.slopes[segment] * (ranks - self.starts[segment])).astype(np.int64)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """The offsets at these ranks."""
        return self._predict(ranks) + self.residuals[ranks]


def _longest_segment(offsets: np.ndarray, at: int, error: int) -> tuple[int, float]:
    """End and slope of the longest line from ``offsets[at]`` that stays within ``error`` of the offsets it passes."""
    low, high, done, size = -np.inf, np.inf, at + 1, 64
    while done < len(offsets):
        end = min(done + size, len(offsets))
        run = np.arange(done - at, end - at)
        rise = offsets[done:end] - offsets[at]
        lows = np.maximum.accumulate(np.maximum((rise - error) / run, low))
        highs = np.minimum.accumulate(np.minimum((rise + error) / run, high))
        fits = int(np.argmin(np.append(lows <= highs, False)))
        if fits:
            low, high = lows[fits - 1], highs[fits - 1]
        done += fits
        if fits < end - done + fits:
            break
        size *= 2
    return done, 0.0 if done == at + 1 else (low + high) / 2


def line_ends(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """0 and the end of every line of texts that stand back to back in ``data`` and end at ``ends``."""
    return np.unique(np.concatenate(([0], np.flatnonzero(data == 10) + 1, ends)))


def _draws(doc_id: int | None, seed: int) -> tuple[int, ...]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[k : k + 4]) for k in (0, 4, 8, 12))


def _rearranged(ids: list, texts: list[bytes], seed: int, rate: int, suffix_first: int) -> Iterator[tuple]:
    """One row per text of a block."""
    ends = np.cumsum([len(t) for t in texts])
    bounds = line_ends(np.frombuffer(b"".join(texts), np.uint8), ends)
    index = RankIndex(bounds)
    last = np.searchsorted(bounds, ends)  # the rank of each text's end
    first = np.concatenate(([0], last[:-1]))
    lines = (last - first).tolist()
    draws = [_draws(doc_id, seed) for doc_id in ids]
    cuts = np.array([sorted((a % (n + 1), b % (n + 1))) for (a, b, _, _), n in zip(draws, lines, strict=True)])
    places = index.offsets(first[:, None] + cuts) - index.offsets(first)[:, None]
    p, s, m = (mark.encode() for mark in MARKS)
    for doc_id, text, n, (_, _, chosen, order), (a, b) in zip(ids, texts, lines, draws, places.tolist(), strict=True):
        if not text or chosen % 100 >= rate or p in text or s in text or m in text:
            yield doc_id, n, "plain", None, None, text
            continue
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        spm = order % 100 < suffix_first
        output = (s, suffix, p, prefix, m, middle) if spm else (p, prefix, s, suffix, m, middle)
        yield doc_id, n, "spm" if spm else "psm", len(prefix.decode()), len(middle.decode()), b"".join(output)


def _blocks(batches: Iterator[pa.RecordBatch], **options) -> Iterator[pa.RecordBatch]:
    """Work on blocks of texts of about 16 MB; a longer text is a block of its own."""
    for batch in batches:
        ids, texts = (column.to_pylist() for column in batch.columns)
        at = 0
        while at < len(ids):
            end, size = at + 1, len(texts[at])
            while end < len(ids) and size + len(texts[end]) <= _BLOCK_BYTES:
                size += len(texts[end])
                end += 1
            columns = list(zip(*_rearranged(ids[at:end], texts[at:end], **options), strict=True))
            outputs = pa.array(columns.pop(), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*[pa.array(c, f.type) for c, f in zip(columns, _SCHEMA)], outputs], schema=_SCHEMA)
            at = end


def move_middles(documents: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """Cut every text in three between lines and move the middle to the end.

    Returns ``doc_id, n, form, prefix_chars, middle_chars, output``; ``n`` is the number of lines.
    ``rate`` percent of the texts are rearranged.  Of these ``suffix_first`` percent have the form
    ``spm``, with the suffix first, the others ``psm``.  The cuts are drawn from ``seed`` and ``doc_id`` alone.

    Empty and null texts, and texts that hold one of the marks, stay ``plain``.  A null ``doc_id``
    draws as one fixed id.  Repeated rows give repeated rows; other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).cast("binary"))
    return texts.mapInArrow(partial(_blocks, seed=seed, rate=rate, suffix_first=suffix_first), from_arrow_schema(_SCHEMA))


def restored_text(output: Column | str, form: Column | str) -> Column:
    """The text that ``move_middles`` rearranged."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "|".join(MARKS))
    orders = {"psm": (1, 3, 2), "spm": (2, 3, 1)}  # where the parts before and between the marks belong
    return F.when(form == "psm", F.concat(*[F.get(parts, F.lit(k)) for k in orders["psm"]])).when(
        form == "spm", F.concat(*[F.get(parts, F.lit(k)) for k in orders["spm"]])
    ).otherwise(output)
