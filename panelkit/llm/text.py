"""Word splitting and Arrow plumbing shared by the text operators.

Texts reach Python as UTF-8 bytes: ``bytes.split()`` splits on exactly the ASCII
white space ``\\x20 \\x09-\\x0D``, and ``bytes.lower()`` lower-cases A-Z only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelkit.session import ensure_checkpoint_dir

# Letters, digits and every non-ASCII byte stay (letters in lower case), the rest become spaces.
_ALNUM = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def alnum(text: bytes) -> bytes:
    """The text in lower case, with spaces for all but ASCII letters and digits and non-ASCII characters."""
    return text.translate(_ALNUM)


def utf8(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator reads, the text as bytes; other columns are pruned from the scan."""
    return df.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("__text"))


def map_batches(df: DataFrame, function: Callable[[list[list]], Iterator[dict]], schema: str) -> DataFrame:
    """Run ``function`` over Arrow batches; it gets one list per column and yields dicts of columns.

    The function is given the columns of one batch at a time, so a task's
    memory follows the batch size, not the partition size.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(partial(_each_batch, function, arrow), schema)


def _each_batch(function, arrow: pa.Schema, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            for out in function([column.to_pylist() for column in batch.columns]):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[f.name], type=f.type) for f in arrow], schema=arrow
                )


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, so that later stages never recompute it."""
    spark: SparkSession = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        ensure_checkpoint_dir(spark)
    return df.checkpoint()


class Rolling:
    """64-bit hashes of any range of a sequence, from running sums of its members' own hashes."""

    BASE = 0x9E3779B97F4A7C15
    _up = np.ones(1, np.uint64)
    _down = np.ones(1, np.uint64)

    def __init__(self, members: np.ndarray):
        n = len(members) + 1
        if len(Rolling._up) < n:
            size = 1 << n.bit_length()
            for name, factor in (("_up", self.BASE), ("_down", pow(self.BASE, -1, 1 << 64))):
                powers = np.full(size, factor, np.uint64)
                powers[0] = 1
                setattr(Rolling, name, np.cumprod(powers, dtype=np.uint64))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(members * self._up[: n - 1], dtype=np.uint64, out=self.sums[1:])

    def ranges(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self.sums[end] - self.sums[first]) * self._down[first] + (end - first).astype(np.uint64)
        value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(32))


_BYTES = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)  # a fixed random number for each byte
_IN_WORD = np.ones(256, bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
_BLOCK = 1 << 20


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word between ASCII white space, in order."""
    parts, at = [], 0
    while at < len(text):
        end = len(text)
        if end - at > _BLOCK:  # cut a very long text behind a word
            end = next((i for i in range(at + _BLOCK, end) if text[i] in b"\t\n\v\f\r "), end)
        data = np.frombuffer(text, np.uint8, end - at, at)
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = _IN_WORD[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        parts.append(Rolling(_BYTES[data]).ranges(edges[::2], edges[1::2]))
        at = end
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


class Vocabulary:
    """Numbers 1, 2, ... for a set of word hashes, and 0 for any other word."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes >> np.uint64(44)] = True

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        out = np.zeros(len(hashes), np.int64)
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        if len(at):
            place = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
            out[at] = np.where(self.hashes[place] == hashes[at], place + 1, 0)
        return out
