"""How much the sources of a language differ in their use of words.

Every task folds whole documents into stripes: per language and term, the number of documents
and the occurrences in each source.  Stripes leave a task when they fill its memory,
are merged by term, and the merged stripes give the divergences directly.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from panelkit.llm.text import cut

# ``sources`` are numbers in the language's sorted list of sources.
_STRIPE = pa.schema({
    "lang": pa.string(), "term": pa.string(), "docs": pa.int64(), "sources": pa.list_(pa.int32()), "counts": pa.list_(pa.int64()),
})
_RESULT = pa.schema({"lang": pa.string(), "source": pa.string(), "part": pa.string(), "item": pa.string(), "value": pa.int64()})
# ASCII other than letters becomes a space, A-Z lower case.
_LETTERS = bytes(c if 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
_BLOCK_BYTES = 1 << 23


@dataclass
class Language:
    """The sources of a language, their occurrences of kept terms, and the number of kept terms."""

    sources: list[str]
    totals: np.ndarray | None = None
    terms: int = 0


def _batch(columns: list, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct keys in order, and each array's sums over equal keys."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate((keys[:1] == keys[:1], keys[1:] != keys[:-1])))
    return keys[starts], *(np.add.reduceat(v[order], starts) if len(keys) else v for v in values)


def _count_terms(texts: list[bytes], groups: np.ndarray, width: int) -> pa.Table:
    """Documents and occurrences of each term in each of the groups that the texts belong to."""
    words = pc.ascii_split_whitespace(pa.array([t.translate(_LETTERS) for t in texts], pa.binary()).cast(pa.string()))
    doc = pc.list_parent_indices(words).to_numpy()
    terms = words.flatten().dictionary_encode()
    real = np.array([len(t) > 0 for t in terms.dictionary.to_pylist()], bool)  # splitting leaves empty strings at the ends
    codes = terms.indices.to_numpy()
    keep = real[codes] if len(codes) else np.zeros(0, bool)
    in_doc, n = _sums(codes[keep].astype(np.int64) * len(texts) + doc[keep], np.ones(int(keep.sum()), np.int64))
    keys, n, docs = _sums(in_doc // len(texts) * width + groups[in_doc % len(texts)], n, np.ones(len(n), np.int64))
    return pa.table({"term": terms.dictionary.take(pa.array(keys // width)), "group": keys % width, "n": n, "docs": docs})


def _stripes(counted: pa.Table, groups: list[tuple[str, int]]) -> Iterator[pa.RecordBatch]:
    """One stripe for each language and term of a table of terms and groups."""
    names = sorted({lang for lang, _ in groups})
    lang_of, source_of = (np.array(c) for c in zip(*[(names.index(lang), source) for lang, source in groups], strict=True))
    terms = counted["term"].combine_chunks().dictionary_encode()
    group, n, docs = (counted[c].to_numpy() for c in ("group", "n", "docs"))
    keys = terms.indices.to_numpy().astype(np.int64) * len(names) + lang_of[group]
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    docs = np.add.reduceat(docs[order], starts)
    sources, n, ends = source_of[group[order]].astype(np.int32), n[order], np.append(starts[1:], len(keys))
    for at in range(0, len(starts), 50_000):
        some = slice(at, at + 50_000)
        first, last = starts[some][0], ends[some][-1]
        offsets = pa.array(np.append(starts[some], last) - first, pa.int32())
        yield pa.RecordBatch.from_arrays([
            pa.array(names).take(pa.array(keys[starts[some]] % len(names))),
            terms.dictionary.take(pa.array(keys[starts[some]] // len(names))),
            pa.array(docs[some]),
            pa.ListArray.from_arrays(offsets, pa.array(sources[first:last])),
            pa.ListArray.from_arrays(offsets, pa.array(n[first:last])),
        ], schema=_STRIPE)


def _fold(batches: Iterator[pa.RecordBatch], languages, most_counts: int) -> Iterator[pa.RecordBatch]:
    """Fold a task's documents into stripes; let them go whenever they hold ``most_counts`` counts."""
    groups = [(lang, k) for lang, known in languages.value.items() for k in range(len(known.sources))]
    number = {(lang, languages.value[lang].sources[k]): at for at, (lang, k) in enumerate(groups)}
    held: list[pa.Table] = []
    for batch in batches:
        langs, sources, texts = (column.to_pylist() for column in batch.columns)
        mine = np.array([number[key] for key in zip(langs, sources, strict=True)], np.int64)
        at = 0
        while at < len(texts):
            end, size = at + 1, len(texts[at])
            while end < len(texts) and size < _BLOCK_BYTES:
                size += len(texts[end])
                end += 1
            held.append(_count_terms(texts[at:end], mine[at:end], len(groups)))
            at = end
            if sum(map(len, held)) > most_counts:
                held = [_combined(held)]
                if len(held[0]) > most_counts // 2:
                    yield from _stripes(held.pop(), groups)
    if held and len(whole := _combined(held)):
        yield from _stripes(whole, groups)


def _combined(tables: list[pa.Table]) -> pa.Table:
    summed = pa.concat_tables(tables).group_by(["term", "group"]).aggregate([("n", "sum"), ("docs", "sum")])
    return summed.select(["term", "group", "n_sum", "docs_sum"]).rename_columns(["term", "group", "n", "docs"])


def _merge(batches: Iterator[pa.RecordBatch], least_docs: int) -> Iterator[pa.RecordBatch]:
    """Merge the stripes of each term, which arrive side by side; terms in fewer documents are left out."""
    last = pa.RecordBatch.from_pylist([], schema=_STRIPE)
    for batch in batches:
        merged = _merged(pa.Table.from_batches([last, batch.cast(_STRIPE)]).combine_chunks().to_batches()) if batch.num_rows else last
        whole, last = merged.slice(0, max(0, merged.num_rows - 1)), merged.slice(max(0, merged.num_rows - 1))
        yield whole.filter(pc.greater_equal(whole["docs"], least_docs))
    yield last.filter(pc.greater_equal(last["docs"], least_docs))


def _merged(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    (batch,) = batches
    same = pc.and_(*(pc.equal(batch[c].slice(1), batch[c].slice(0, batch.num_rows - 1)) for c in ("lang", "term")))
    starts = np.flatnonzero(np.concatenate(([True], ~same.to_numpy(zero_copy_only=False))))
    stripe = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, batch.num_rows)))
    sources, counts = batch["sources"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
    width = int(sources.max()) + 1
    keys, counts = _sums(stripe[pc.list_parent_indices(batch["sources"]).to_numpy()] * width + sources, counts)
    offsets = pa.array(np.searchsorted(keys, np.arange(len(starts) + 1) * width), pa.int32())
    first = pa.array(starts)
    return pa.RecordBatch.from_arrays([
        batch["lang"].take(first), batch["term"].take(first), pa.array(np.add.reduceat(batch["docs"].to_numpy(), starts)),
        pa.ListArray.from_arrays(offsets, pa.array((keys % width).astype(np.int32))),
        pa.ListArray.from_arrays(offsets, pa.array(counts)),
    ], schema=_STRIPE)


def shares(counts: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * (counts + 1) / whole)``, exact without leaving 64 bits for up to 9 * 10**15 occurrences."""
    result, rest = np.divmod(counts + 1, whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        result = result * 1000 + digits
    return result + 1


def _differences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _diverge(batches: Iterator[pa.RecordBatch], languages, top: int) -> Iterator[pa.RecordBatch]:
    """A task's part of the sum for each pair of sources, and its most telling terms for each source."""
    pairs: dict[str, np.ndarray] = {}
    telling: dict[tuple[str, int], list] = defaultdict(list)
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            known: Language = languages.value[lang]
            size = len(known.sources)
            total = pairs.setdefault(lang, np.zeros((size, size), np.int64))
            mine = batch.filter(pc.equal(batch["lang"], lang))
            step = max(1, 1_000_000 // size)
            for at in range(0, mine.num_rows, step):
                block = mine.slice(at, step)
                counts = np.zeros((block.num_rows, size), np.int64)
                row = pc.list_parent_indices(block["sources"]).to_numpy()
                counts[row, block["sources"].flatten().to_numpy()] = block["counts"].flatten().to_numpy()
                p = shares(counts, known.totals + known.terms)
                for k in range(size):
                    total[k] += _differences(p[:, k : k + 1], p).sum(axis=0)
                q = shares(counts.sum(axis=1), known.totals.sum() + known.terms)[:, None]
                values = np.where((counts > 0) & (p > q), _differences(p, q), -1)
                for k in range(size):
                    telling[lang, k] = _best(telling[lang, k], values[:, k], block["term"], top)
    for lang, total in pairs.items():
        names = languages.value[lang].sources
        for k, source in enumerate(names):
            others = [(other, value) for j, (other, value) in enumerate(zip(names, total[k].tolist(), strict=True)) if j != k]
            yield _rows(lang, source, "pair", others)
    for (lang, k), best in telling.items():
        yield _rows(lang, languages.value[lang].sources[k], "term", [(term.decode(), -value) for value, term in best])


def _best(best: list[tuple[int, bytes]], values: np.ndarray, terms: pa.Array, top: int) -> list[tuple[int, bytes]]:
    """The ``top`` pairs of negative value and term, among those so far and the terms whose value isn't negative."""
    least = max(0, -best[-1][0]) if len(best) == top else 0
    if len(values) > top:
        least = max(least, int(np.partition(values, -top)[-top]))
    rows = np.flatnonzero(values >= least)
    fresh = [(-value, term.encode()) for value, term in zip(values[rows].tolist(), terms.take(pa.array(rows)).to_pylist(), strict=True)]
    return heapq.nsmallest(top, best + fresh)


def _rows(lang: str, source: str, part: str, items: list[tuple[str, int]]) -> pa.RecordBatch:
    names, values = zip(*items, strict=True) if items else ((), ())
    return _batch([[lang] * len(items), [source] * len(items), [part] * len(items), names, values], _RESULT)


def _all_pairs(batches: Iterator[pa.RecordBatch], languages) -> Iterator[pa.RecordBatch]:
    """Every pair of sources of a language with value 0, for languages that keep no term."""
    for batch in batches:
        for lang, source in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            yield _rows(lang, source, "pair", [(other, 0) for other in languages.value[lang].sources if other != source])


def source_divergences(documents: DataFrame, least_docs: int = 3, top_terms: int = 200, most_counts: int = 3_000_000) -> DataFrame:
    """Compare the sources of each language by their words: ``lang, source, part, item, value, rank``.

    Words are runs of letters (and other characters beyond ASCII), A-Z in lower case.  A
    language keeps those in ``least_docs`` of its documents.  A word's share of a source is ``p``, counted in
    billionths with one occurrence added to each word; ``floor((p - q)**2 / q)`` says how far it is from ``q``.

    - ``pair``: for each other source, this summed over all kept words, ``q`` being the other's share.
    - ``term``: the ``top_terms`` words that the source uses more than its language (``q``) does.

    ``rank`` counts from 1 by falling value, then by item.  Null texts, languages and sources count as
    empty.  Sources without words are compared like any other; without documents the result is empty.
    The driver and each task hold one number per pair of sources, as many as the result has rows.
    """
    docs = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")],
                            F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    stripe, result = from_arrow_schema(_STRIPE), from_arrow_schema(_RESULT)
    groups = docs.select("lang", "source").distinct()
    languages: dict[str, Language] = {}
    for lang, source in sorted(map(tuple, groups.collect())):
        languages.setdefault(lang, Language([])).sources.append(source)
    context = documents.sparkSession.sparkContext
    folded = docs.mapInArrow(partial(_fold, languages=context.broadcast(languages), most_counts=most_counts), stripe)
    merged = cut(
        folded.repartition("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(partial(_merge, least_docs=least_docs), stripe)
    )
    counted = merged.select("lang", F.explode(F.map_from_arrays("sources", "counts")).alias("source", "n"))
    totals = {(r.lang, r.source): r.n for r in counted.groupBy("lang", "source").agg(F.sum("n").alias("n")).collect()}
    terms = {r.lang: r.n for r in merged.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    for lang, known in languages.items():
        known.totals = np.array([totals.get((lang, k), 0) for k in range(len(known.sources))], np.int64)
        known.terms = terms.get(lang, 0)
    sent = context.broadcast(languages)
    found = merged.select("lang", "term", "sources", "counts").mapInArrow(partial(_diverge, languages=sent, top=top_terms), result)
    values = found.union(groups.mapInArrow(partial(_all_pairs, languages=sent), result))
    # A term comes from one task only, so the sum leaves it as it is.
    summed = values.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return summed.withColumn("rank", place).where((F.col("part") == "pair") | (F.col("rank") <= top_terms))
