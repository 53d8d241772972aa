"""Language identification by error-correcting output codes.

Each language has a codeword. A linear classifier on byte trigrams predicts each
bit, and decoding picks the codeword with the least loss, weighting every bit by
how well it was learned for that language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.text import map_batches

DIMS = 2048
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
# ASCII other than letters becomes a space.
_LETTERS = bytes(c if 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def features(text: str) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams in the whole lower-cased text."""
    letters = b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split()) + b" "
    b = np.frombuffer(letters, np.uint8).astype(np.uint32)
    grams = b[:-2] | b[1:-1] << 8 | b[2:] << 16
    counts = np.bincount((grams * np.uint32(2654435761)) >> np.uint32(21), minlength=DIMS)
    return np.sqrt(counts / max(1, len(grams))).astype(np.float32)


@dataclass
class LanguageModel:
    """Codewords, bit classifiers and the trust in each bit for each language."""

    languages: list[str]
    codes: np.ndarray  # languages x bits, of -1 and 1
    weights: np.ndarray  # (DIMS + 1) x bits
    trust: np.ndarray  # languages x bits; a row adds up to 1

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float], list[bool]]:
        """Language, score from 0 to 1 and whether the decoding was ambiguous, for each text."""
        known = [i for i, t in enumerate(texts) if self.languages and t and _LETTER.search(t)]
        names, scores, unsure = [UNKNOWN] * len(texts), [0.0] * len(texts), [True] * len(texts)
        for at in range(0, len(known), 512):
            rows = known[at : at + 512]
            x = np.stack([features(texts[i]) for i in rows])
            margins = x @ self.weights[:-1] + self.weights[-1]
            # Loss of each codeword: bits on the wrong side, or short of the margin, count by their trust.
            loss = np.stack([(np.maximum(0, 1 - margins * c) ** 2) @ t for c, t in zip(self.codes, self.trust, strict=True)], axis=1)
            chance = np.exp(-4 * (loss - loss.min(axis=1, keepdims=True)))
            chance /= chance.sum(axis=1, keepdims=True)
            for i, best, p in zip(rows, chance.argmax(axis=1).tolist(), chance.max(axis=1).tolist(), strict=True):
                names[i], scores[i], unsure[i] = self.languages[best], float(p), p < 0.5
        return names, scores, unsure


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """``n`` codewords of about ``10 log2 n`` bits: of many random codes, that with the largest least distance."""
    bits = max(1, int(np.ceil(10 * np.log2(max(n, 2)))))
    rng, best, apart = np.random.default_rng(seed), None, -1
    for _ in range(300):
        code = rng.choice([-1, 1], (n, bits))
        if n > 1:
            code[:, np.abs(code.sum(axis=0)) == n] *= np.where(np.arange(n) % 2, 1, -1)[:, None]  # no constant bit
        near = min(((bits - code @ code.T) / 2 + bits * np.eye(n)).min(), bits)
        if near > apart:
            best, apart = code, near
    return best


def _sampled_features(columns: list[list]) -> Iterator[dict]:
    langs, texts = columns
    yield {"lang": langs, "x": [features(t).astype(np.float16).tobytes() for t in texts]}


def draw_texts(labelled: DataFrame, max_rows: int) -> DataFrame:
    """``lang`` and ``text`` of about ``max_rows`` distinct texts, spread evenly over the languages.

    They are drawn by a hash of the text over all rows, so copies of a text count once.
    """
    rows = labelled.filter("lang is not null and text is not null").select("lang", "text").filter(F.col("text").rlike(r"\p{L}"))
    counts = {r.lang: r.n for r in rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not counts:
        return rows
    each = max_rows / len(counts)
    share = F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, min(1.0, each / n))])
    return rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003).distinct()


def train_language_model(labelled: DataFrame, max_rows: int = 6000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``max_rows`` texts (see ``draw_texts``).

    Rows without a language or letters are left out. Without any row, every text is predicted ``und``.
    """
    sample = map_batches(draw_texts(labelled, max_rows), _sampled_features, "lang string, x binary").collect()
    if not sample:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((DIMS + 1, 1)), np.zeros((0, 1)))
    sample.sort(key=lambda r: (r.lang, bytes(r.x)))
    languages = sorted({r.lang for r in sample})
    y = np.array([languages.index(r.lang) for r in sample])
    x = np.stack([np.frombuffer(r.x, np.float16) for r in sample]).astype(np.float32)
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    codes = codewords(len(languages))
    balance = (len(y) / np.bincount(y) / len(languages))[y].astype(np.float32)[:, None]
    gram = x.T @ (x * balance) + 0.3 * np.eye(DIMS + 1, dtype=np.float32)
    weights = np.linalg.solve(gram, x.T @ (codes[y] * balance).astype(np.float32))
    right = (x @ weights) * codes[y] > 0
    trust = np.stack([right[y == k].mean(axis=0) for k in range(len(languages))])
    trust = np.maximum(trust - 0.5, 1e-3)
    return LanguageModel(languages, codes, weights, trust / trust.sum(axis=1, keepdims=True))


def _predict(columns: list[list], model) -> Iterator[dict]:
    ids, texts = columns
    names, scores, unsure = model.value.predict(texts)
    yield {"doc_id": ids, "lang_pred": names, "score": scores, "ambiguous": unsure}


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each whole text: ``doc_id, lang_pred, score, ambiguous``.

    ``score`` compares the codeword's loss with those of the others. Null texts and texts without a letter
    are ``und`` with score 0 and ambiguous. Every row gets a row, repeated ones too; only the text is looked at.
    An empty table gives no rows, and texts of any length are read whole.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return map_batches(rows, partial(_predict, model=sent), "doc_id bigint, lang_pred string, score double, ambiguous boolean")
