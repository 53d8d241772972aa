"""The corpus jobs over a small data folder with nulls and repeated rows, against plain versions of their columns."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from panelkit.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def texts(spark, data_dir) -> list[tuple]:
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()]


def _rows(df, *columns: str) -> Counter:
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_repeated_passages(spark, data_dir, texts):
    words = [(doc_id, WORD.findall(text)) for doc_id, text in texts]
    seen = Counter(tuple(w[i : i + 35]) for _, w in words for i in range(len(w) - 34))
    want = Counter()
    for doc_id, w in words:
        gone = {k for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for k in range(i, i + 35)}
        want[doc_id, len(w), len(gone), _sha256(" ".join(x for i, x in enumerate(w) if i not in gone))] += 1
    assert _rows(queries.repeated_passages(spark, data_dir), "doc_id", "n_words", "n_removed", "kept_sha256") == want


def test_near_duplicate_fingerprints(spark, data_dir, texts):
    want = Counter()
    for doc_id, text in texts:
        words = WORD.findall(text.translate(LOWER))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3) if words else 0)]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        want[doc_id, f"{bits:016x}"] += 1
    assert _rows(queries.near_duplicate_groups(spark, data_dir), "doc_id", "fingerprint") == want


def test_quality_counts(spark, data_dir, texts):
    want = Counter()
    for doc_id, text in texts:
        words = WORD.findall(text)
        windows = defaultdict(list)
        for i in range(len(words) - 2):
            windows[tuple(words[i : i + 3])].append(i)
        repeated = len({k for places in windows.values() if len(places) > 1 for i in places for k in range(i, i + 3)})
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        want[doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed] += 1
    found = queries.quality_outliers(spark, data_dir)
    assert _rows(found, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == want
    assert found.where("kept and base_failed").count() == 0


def test_benchmark_contamination(spark, data_dir, texts):
    windows = defaultdict(set)
    for item, text in spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text").collect():
        words = ALNUM.findall((text or "").translate(LOWER))
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i : i + 13])].add(item)
    sizes, want = {len(w) for w in windows}, {}
    held = defaultdict(list)
    for doc_id, text in texts:
        held[doc_id].append(text)
    for doc_id, (text, *_) in held.items():
        words = ALNUM.findall(text.translate(LOWER))
        hit, items = set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if (window := tuple(words[i : i + size])) in windows:
                    hit.update(range(i, i + size))
                    items |= windows[window]
        names = ",".join(sorted(str(item) for item in items if item is not None))
        want[doc_id] = (len(words), len(hit), _sha256(names), bool(hit) and 20 * len(hit) >= len(words))
    found = queries.benchmark_contamination(spark, data_dir).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.items_sha256, r.contaminated) for r in found} == want


def test_middles_moved(spark, data_dir, texts):
    found = queries.middles_moved(spark, data_dir)
    assert _rows(found, "doc_id", "restored_sha256") == Counter((doc_id, _sha256(text)) for doc_id, text in texts)
    assert {"spm", "psm"} <= {r.form for r in found.select("form").collect()}


def test_archived_pages(spark, data_dir):
    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{data_dir}/pages.parquet").collect()]
    largest = {html: max(i for i, other in pages if other == html) for html in {html for _, html in pages if len(html) >= 1000}}
    want = Counter(
        (i, len(html), hashlib.sha1(html).hexdigest(), largest[html] if largest.get(html, i) != i else None) for i, html in set(pages)
    )
    found = queries.archived_pages(spark, data_dir)
    assert set(_rows(found, "page_id", "payload_bytes", "payload_digest", "refers_to")) == set(want)
    assert found.where("(record_type = 'revisit') != (refers_to is not null)").count() == 0


def test_predictions_cover_every_document(spark, data_dir, texts):
    def fold(doc_id: int, folds: int) -> int:
        return zlib.crc32(str(doc_id).encode()) % folds

    languages = queries.document_languages(spark, data_dir)
    assert _rows(languages, "doc_id", "held_out") == Counter((doc_id, fold(doc_id, 4) == 2) for doc_id, _ in texts)
    toxicity = queries.toxicity_scores(spark, data_dir)
    assert _rows(toxicity, "doc_id", "held_out") == Counter((doc_id, fold(doc_id, 5) == 0) for doc_id, _ in texts)
    for found in (languages, toxicity):
        assert found.where("score is null or score not between 0 and 1").count() == 0
    assert toxicity.where("(score >= 0.5) != (predicted = 1)").count() == 0
