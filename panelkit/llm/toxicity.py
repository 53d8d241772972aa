"""Toxicity scores from a weighted finite-state grammar over clauses.

A lexicon learned from labelled texts marks insults by word stem. Composed transducers (``grammar``) read
each clause that holds a mark or a threat and tell apart what is said of
someone, denied, or only reported; weights fitted to the labels turn the
matched clauses into a score.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.grammar import AIMED, GRAMMAR, INSULT, KINDS, NEGATION, REACH, REPORT, TARGET, THREAT, THREATENS, WORD
from panelkit.llm.text import alnum, cut, map_batches

# English, German, French and Spanish function words of the grammar.
THREATS = "kill hurt beat destroy shoot stab umbringen töten schlagen tuer frapper détruire matar golpear destruir".split()
TARGETS = (
    "you your he she they him her them du dich dir ihr euch er sie tu te toi vous il elle ils usted tú ti ustedes él ella ellos"
).split()
NEGATIONS = "not no never isn aren nicht kein keine nie ne pas jamais nunca ni".split()
REPORTS = "said says called calls claimed wrote quoted sagte nannte schrieb dit disait appelé dijo llamó escribió".split()
CLASSES = {
    w.encode(): c
    for c, words in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS)) for w in words
}
_CLAUSE = re.compile(rb"[.!?;:\n]")
STEMS = (4, 5)


def stems(word: bytes) -> tuple[bytes, ...]:
    """The starts of a word by which the lexicon knows it."""
    return tuple(word[:n] for n in STEMS) if len(word) > STEMS[0] else (word,)


@dataclass
class ToxicityModel:
    """Stems with their weight, and the weight of each kind of clause."""

    lexicon: dict[bytes, float]
    weights: np.ndarray

    def __post_init__(self):
        self.marks = ahocorasick.Automaton()
        for word in [*self.lexicon, *(w.encode() + b" " for w in THREATS)]:
            self.marks.add_word((b" " + word).decode("latin-1"), len(word))
        self.marks.make_automaton()

    def clauses(self, text: bytes) -> np.ndarray:
        """Summed lexicon weight of the insults and threats of each kind in the text."""
        out = np.zeros(KINDS)
        flat = b" " + alnum(text) + b" "
        done, ends = -1, None
        for last, length in self.marks.iter(flat.decode("latin-1")):
            at = last - length  # where the word starts in the text
            if at < done:
                continue
            if ends is None:
                ends = [m.start() for m in _CLAUSE.finditer(text)]
            clause = bisect_left(ends, at)
            first = ends[clause - 1] + 1 if clause else 0
            done = ends[clause] if clause < len(ends) else len(text)
            self._read(alnum(text[first:done]).split(), out)
        return out

    def _read(self, words: list[bytes], out: np.ndarray) -> None:
        """Read the clause by the grammar; each insult counts by its kind, and so does a threat aimed at someone."""
        symbols, values, plain = [], [], 0
        for word in words:
            kind = CLASSES.get(word)
            if kind is None:
                value = max((self.lexicon.get(s, 0.0) for s in stems(word)), default=0.0)
                kind = INSULT if value else WORD
            if kind in (INSULT, THREAT):
                values.append(value if kind == INSULT else 1.0)
            plain = plain + 1 if kind == WORD else 0
            if plain <= REACH:  # further plain words in a row change no state
                symbols.append(kind)
        for kind, value in zip(GRAMMAR.best(symbols), values, strict=True):
            if kind & AIMED or not kind & THREATENS:
                out[kind] += value

    def score(self, text: bytes) -> float:
        value = float(np.minimum(self.clauses(text), 10) @ self.weights[:-1] + self.weights[-1])
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, value))))


def _count_stems(columns: list[list]) -> Iterator[dict]:
    """How many toxic and clean texts of each half hold each stem; without a stem, how many there are."""
    seen = Counter()
    for text, toxic, half in zip(*columns, strict=True):
        seen.update((stem, toxic, half) for stem in {None, *(s for w in set(alnum(text).split()) for s in stems(w))})
    yield {"stem": [k[0] for k in seen], "toxic": [k[1] for k in seen], "half": [k[2] for k in seen], "n": list(seen.values())}


def learn_lexicon(sample: DataFrame, least: int = 5, odds: float = 3.0) -> dict[bytes, float]:
    """Stems in at least ``least`` toxic texts whose log-odds of being toxic are ``odds`` or more.

    They are counted on the executors; only those that are far more common in toxic texts reach the driver.
    """
    counted = map_batches(sample, _count_stems, "stem binary, toxic int, half int, n bigint").groupBy("stem").agg(
        *[F.coalesce(F.sum(F.when(F.col("toxic") == label, F.col("n"))), F.lit(0)).alias(name) for label, name in ((1, "bad"), (0, "good"))]
    )
    rows = counted.filter((F.col("stem").isNull()) | ((F.col("bad") >= least) & (F.col("bad") >= 20 * F.col("good")))).collect()
    whole = next(((r.bad, r.good) for r in rows if r.stem is None), (0, 0))
    values = {
        bytes(r.stem): math.log((r.bad + 0.5) / (whole[0] + 1)) - math.log((r.good + 0.5) / (whole[1] + 1)) for r in rows if r.stem is not None
    }
    return {stem: value for stem, value in sorted(values.items()) if value >= odds}


def _read_clauses(columns: list[list], lexicon: dict[bytes, float]) -> Iterator[dict]:
    model = ToxicityModel(lexicon, np.zeros(KINDS + 1))
    texts, toxic, _ = columns
    yield {"x": [np.minimum(model.clauses(t), 10).tolist() for t in texts], "toxic": toxic}


def _drawn(rows: DataFrame, key: str, max_rows: int) -> Column:
    """Whether the hash of ``key`` puts a row in a sample of about ``max_rows``, half of them toxic if there are as many."""
    counts = {r.toxic: r.n for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = (max_rows / 2 / max(1, counts.get(label, 0)) for label in (1, 0))
    return F.pmod(F.xxhash64(key), F.lit(1_000_003)) < F.when(F.col("toxic") == 1, toxic).otherwise(clean) * 1_000_003


def draw_labelled(documents: DataFrame, labels: DataFrame, max_rows: int = 12000) -> DataFrame:
    """``text`` and ``toxic`` of about ``max_rows`` labelled documents, to learn from.

    The labels are drawn first, so that only a list of that size is sent to the
    documents and no text is shuffled. Labels other than 0 and 1 are left out.
    """
    rows = labels.filter("toxic in (0, 1)").select("doc_id", "toxic")
    return documents.select("doc_id", "text").join(F.broadcast(rows.filter(_drawn(rows, "doc_id", max_rows))), "doc_id").select("text", "toxic")


def train_toxicity_model(labelled: DataFrame, max_rows: int = 12000) -> ToxicityModel:
    """Learn from ``text`` and ``toxic`` (0 or 1) of about ``max_rows`` distinct texts, half of them toxic if there are as many.

    The sample is drawn by a hash of the text over all rows; null texts and labels are
    left out. The driver gets counts of its stems and clauses, never texts. Without toxic texts every score is low.
    """
    rows = labelled.filter("text is not null and toxic in (0, 1)").select("text", "toxic")
    drawn = rows.filter(_drawn(rows, "text", max_rows)).groupBy("text").agg(F.max("toxic").cast("int").alias("toxic"))
    sample = cut(drawn.select(F.col("text").cast("binary").alias("text"), "toxic", F.pmod(F.xxhash64(F.lit("half"), "text"), F.lit(2)).cast("int").alias("half")))
    # Weights are fitted on texts that the lexicon hasn't seen.
    read = partial(_read_clauses, lexicon=learn_lexicon(sample.filter("half = 0")))
    clauses = sorted((tuple(r.x), r.toxic) for r in map_batches(sample.filter("half = 1"), read, "x array<double>, toxic int").collect())
    x = np.array([(*kinds, 1) for kinds, _ in clauses]).reshape(-1, KINDS + 1)
    return ToxicityModel(learn_lexicon(sample), _fit(x, np.array([toxic for _, toxic in clauses], float)))


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, held near the grammar's own weights.

    Those say that an insult counts 1 and a threat 2, more with a target, and less when denied or reported.
    """
    prior = np.array([(2.0 if k >= 8 else 1.0) * (1.3 if k & 1 else 1) * (0.5 if k & 2 else 1) * (0.5 if k & 4 else 1) for k in range(KINDS)] + [-3.0])
    weights, pull = prior.copy(), np.append(np.full(KINDS, 3.0), 0.1)
    for _ in range(30 if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = x.T @ (p - y) + pull * (weights - prior)
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), step)
    return np.append(np.maximum(weights[:-1], 0), weights[-1])


def _score(columns: list[list], lexicon) -> Iterator[dict]:
    model = ToxicityModel(*lexicon.value)
    ids, texts = columns
    yield {"doc_id": ids, "score": [model.score(t) for t in texts]}


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text from 0 to 1: ``doc_id, score``.

    Null and empty texts match no clause and get the model's lowest score. Repeated rows stay; other
    columns are ignored. An empty table gives no rows, and texts of any length are read whole.
    """
    sent = documents.sparkSession.sparkContext.broadcast((model.lexicon, model.weights))
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("__text"))
    return map_batches(rows, partial(_score, lexicon=sent), "doc_id bigint, score double")
