"""SentencePiece encoding and decoding with a max-plus parallel scan for giant documents.

The best segmentation of a text maximises the sum of its pieces' scores. A giant
document is split into chunks; for each, a transfer matrix gives the best score
from every entry state (characters already taken by a piece of the chunk before)
to every exit state. Max-plus products of the matrices fix the states at all
boundaries, and then every chunk is backtraced on its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.text import map_batches

SPACE = "▁"
NEVER = -math.inf
ENCODED = "doc_id bigint, pieces array<int>, score double"
@dataclass
class Pieces:
    """A vocabulary of scored pieces, with byte pieces for characters it lacks."""

    model: bytes  # a unigram SentencePiece model that adds no space of its own
    scored: dict[str, float]
    scores: np.ndarray  # of each id; a character spelled in bytes scores once
    spelled: list[bytes]  # what each id stands for

    def __post_init__(self):
        self.longest = max(map(len, self.scored))
        self.unknown = min(self.scored.values()) - 10
        # A space starts a piece unless it follows another, so no piece reaches across the border before it.
        if any(SPACE in p.lstrip(SPACE) for p in self.scored):
            raise ValueError("a piece holds a space behind other characters")

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "processor"}

    @cached_property
    def processor(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self.model)

    def encode(self, texts: list[str]) -> list[tuple[list[int], float]]:
        """Ids and score of each escaped text."""
        return [(ids, float(self.scores[ids].sum()) if ids else 0.0) for ids in self.processor.encode(texts, num_threads=1)]

    def reach(self, text: str, start: int, end: int) -> list[float]:
        """Best score of each position when pieces start from ``start`` up to before ``end``."""
        score = [NEVER] * (len(text) + self.longest)
        score[start] = 0.0
        for i in range(start, end):
            base = score[i]
            if base == NEVER:
                continue
            for j in range(i + 1, min(len(text), i + self.longest) + 1):
                if (found := self.scored.get(text[i:j])) is not None:
                    score[j] = max(score[j], base + found)
            if text[i] not in self.scored:
                score[i + 1] = max(score[i + 1], base + self.unknown)
        return score

    def transfer(self, text: str, size: int) -> np.ndarray:
        """Best score from each entry to each exit state of a chunk of ``size`` characters, with what follows it."""
        out = np.full((self.longest, self.longest), NEVER)
        borders = [i for i in range(1, size) if text[i] == SPACE and text[i - 1] != SPACE]
        if not borders:
            for i in range(self.longest):
                if i < size:
                    out[i] = self.reach(text, i, size)[size : size + self.longest]
                else:  # the piece before reaches across the whole chunk
                    out[i, i - size] = 0.0
            return out
        first, last = borders[0], borders[-1]
        entries = min(self.longest - 1, first) + 1
        *heads, middle = self.encode([*(text[i:first] for i in range(entries)), text[first:last]])
        out[:entries] = np.array([score for _, score in heads])[:, None] + middle[1]
        return out + self.reach(text, last, size)[size : size + self.longest]


def read_pieces(path: str) -> Pieces:
    """Read a SentencePiece model file with byte pieces.

    Unigram models carry log probabilities. A BPE model's scores are merge ranks; the pieces are taken to be
    Zipf-distributed over them, so a piece's score is minus the logarithm of its rank.
    """
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    ranked = model.trainer_spec.model_type == model.trainer_spec.BPE
    kind = sentencepiece_model_pb2.ModelProto.SentencePiece
    scored, spelled = {}, []
    scores = np.zeros(len(model.pieces))
    for i, p in enumerate(model.pieces):
        spelled.append(b"")
        if p.type == kind.BYTE:
            spelled[i] = bytes([int(p.piece[1:-1], 16)])
        elif p.type in (kind.NORMAL, kind.USER_DEFINED):
            p.score = -math.log(10 - p.score) if ranked else p.score
            scored[p.piece] = scores[i] = p.score
            spelled[i] = p.piece.replace(SPACE, " ").encode()
    for i, p in enumerate(model.pieces):
        if p.type == kind.BYTE and not 0x80 <= spelled[i][0] < 0xC0:
            scores[i] = min(scored.values()) - 10
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    model.normalizer_spec.add_dummy_prefix = False
    return Pieces(model.SerializeToString(), scored, scores, spelled)


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus product of stacks of matrices."""
    return (a[..., :, :, None] + b[..., None, :, :]).max(axis=-2)


def suffix_products(matrices: np.ndarray) -> np.ndarray:
    """For each matrix, the max-plus product of it and all that follow, by an associative scan."""
    out, step = matrices.copy(), 1
    while step < len(out):
        for at in range(0, len(out) - step, 256):  # in blocks: a product takes longest^3 numbers
            stop = min(at + 256, len(out) - step)
            out[at:stop] = max_plus(out[at:stop], out[at + step : stop + step].copy())
        step *= 2
    return out


def _escape(text: str) -> str:
    return SPACE + text.replace(" ", SPACE) if text else ""


def _blocks(texts: list[str], chars: int = 500_000) -> Iterator[slice]:
    """Slices of a batch of about ``chars`` characters: an id takes far more memory than a character."""
    start = size = 0
    for at, text in enumerate(texts):
        size += len(text)
        if size >= chars or at == len(texts) - 1:
            yield slice(start, at + 1)
            start, size = at + 1, 0


def _encode_whole(columns: list[list], pieces) -> Iterator[dict]:
    ids, texts = columns
    for rows in _blocks(texts):
        encoded = pieces.value.encode([_escape(t) for t in texts[rows]])
        yield {"doc_id": ids[rows], "pieces": [e[0] for e in encoded], "score": [e[1] for e in encoded]}


def _split(columns: list[list], size: int, overlap: int) -> Iterator[dict]:
    for key, text in zip(*columns, strict=True):
        text = _escape(text)
        starts = range(0, len(text), size)
        yield {
            "key": [key] * len(starts), "chunk": list(range(len(starts))),
            "size": [min(size, len(text) - a) for a in starts], "part": [text[a : a + size + overlap] for a in starts],
        }


def _matrices(columns: list[list], pieces) -> Iterator[dict]:
    keys, chunks, sizes, parts = columns
    yield {"key": keys, "chunk": chunks, "matrix": [pieces.value.transfer(p, n).tobytes() for p, n in zip(parts, sizes, strict=True)]}


def _states(table: pa.Table) -> pa.Table:
    """Entry and exit state of every chunk of one document; a matrix is a small part of its chunk's size."""
    table = table.sort_by("chunk")
    matrices = np.stack([np.frombuffer(m) for m in table["matrix"].to_pylist()])
    states = math.isqrt(matrices.shape[1])
    matrices = matrices.reshape(-1, states, states)
    onward = np.concatenate((suffix_products(matrices)[1:, :, 0], np.where(np.arange(states) == 0, 0.0, NEVER)[None]))
    entries = [0]
    for matrix, rest in zip(matrices, onward, strict=True):
        entries.append(int(np.argmax(matrix[entries[-1]] + rest)))
    return pa.table({
        "key": table["key"], "chunk": table["chunk"],
        "entry": pa.array(entries[:-1], pa.int32()), "exit": pa.array(entries[1:], pa.int32()),
    })


def _backtrace(columns: list[list], pieces) -> Iterator[dict]:
    for rows in _blocks(columns[3]):
        keys, chunks, sizes, parts, entries, exits = (c[rows] for c in columns)
        encoded = pieces.value.encode([p[a : n + b] for p, n, a, b in zip(parts, sizes, entries, exits, strict=True)])
        yield {"key": keys, "chunk": chunks, "pieces": [e[0] for e in encoded], "score": [e[1] for e in encoded]}


def encode_pieces(documents: DataFrame, pieces: Pieces, chunk_chars: int = 32_768) -> DataFrame:
    """Encode every whole text into the piece ids with the highest total score: ``doc_id, pieces, score``.

    Texts longer than ``chunk_chars`` are split, and their chunks spread over the tasks; the result is as
    good as that of one pass over the whole text. Null and empty texts have no pieces and score 0. Repeated rows
    stay; other columns are ignored.
    """
    sent = documents.sparkSession.sparkContext.broadcast(pieces)
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    short = map_batches(rows.filter(F.length("text") <= chunk_chars), partial(_encode_whole, pieces=sent), ENCODED)

    giant = rows.filter(F.length("text") > chunk_chars).withColumn("key", F.xxhash64("doc_id", "text"))
    copies = giant.groupBy("key").agg(F.first("doc_id").alias("doc_id"), F.count("*").cast("int").alias("copies"))
    chunks = map_batches(
        giant.dropDuplicates(["key"]).select("key", "text"), partial(_split, size=chunk_chars, overlap=pieces.longest - 1),
        "key bigint, chunk int, size int, part string",
    ).repartition("key", "chunk")
    matrices = map_batches(chunks, partial(_matrices, pieces=sent), "key bigint, chunk int, matrix binary")
    states = matrices.groupBy("key").applyInArrow(_states, "key bigint, chunk int, entry int, exit int")
    traced = map_batches(
        chunks.join(states, ["key", "chunk"]).select("key", "chunk", "size", "part", "entry", "exit"),
        partial(_backtrace, pieces=sent), "key bigint, chunk int, pieces array<int>, score double",
    )
    whole = traced.groupBy("key").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "pieces"))), lambda x: x["pieces"])).alias("pieces"),
        F.sum("score").alias("score"),
    )
    long = whole.join(copies, "key").select("doc_id", "pieces", "score", F.explode(F.sequence(F.lit(1), "copies")))
    return short.union(long.select("doc_id", "pieces", "score"))


def _decode(batches: Iterator[pa.RecordBatch], spelled: list[bytes]) -> Iterator[pa.RecordBatch]:
    table = pa.array(spelled, pa.large_binary())
    for batch in (b.slice(at, 200) for b in batches for at in range(0, b.num_rows, 200)):
        pieces = batch["pieces"].fill_null([]) if batch["pieces"].null_count else batch["pieces"]
        flat = table.take(pieces.flatten())
        # The taken values lie one after another, so a document is one slice of their bytes.
        ends = np.frombuffer(flat.buffers()[1], np.int64)[: len(flat) + 1] if len(flat) else np.zeros(1, np.int64)
        data = memoryview(flat.buffers()[2] or b"") if len(flat) else b""
        borders = ends[np.concatenate(([0], np.cumsum(pieces.value_lengths().to_numpy(zero_copy_only=False))))].tolist()
        texts = [bytes(data[a:b]).decode("utf-8", "replace")[1:] for a, b in zip(borders, borders[1:], strict=False)]
        yield batch.append_column("text", pa.array(texts, pa.string()))


def decode_pieces(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """Add the ``text`` that ``pieces`` spell, without the space put before it; no pieces, or null, spell the empty text."""
    rows = encoded.select("doc_id", "pieces", "score")
    return rows.mapInArrow(partial(_decode, spelled=pieces.spelled), ENCODED + ", text string")
