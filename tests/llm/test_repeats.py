"""Operators that find repeats, against brute force on small made-up texts with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from panelkit.llm import simhash
from panelkit.llm.decontamination import find_contamination
from panelkit.llm.lines import remove_repeated_lines
from panelkit.llm.passages import remove_repeated_passages

SCHEMA = "doc_id bigint, text string, lang string, source string, key string, n bigint"


def _texts() -> list[str | None]:
    """Random texts over few words, copies, shared passages, repeated words, and null, empty and blank texts."""
    rng = random.Random(3)
    words = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(25)]
    shared = " ".join(rng.choices(words, k=20))
    texts += [f"{texts[i]}\n{shared}  {texts[i + 1]}" for i in range(5)]
    lines = [" ".join(rng.choices(words, k=4)) for _ in range(8)]
    texts += ["\n".join(rng.choices(lines, k=12)) for _ in range(6)] + ["a\n\nb\n \nc", "x\na\nb\n\nc\ny"]
    return texts + [texts[0], texts[0], "De " * 50, None, "", " \n\t", "A b"]


@pytest.fixture(scope="module")
def documents(spark):
    """The texts, with columns whose names operators might use themselves."""
    return spark.createDataFrame([(i, t, None, None, "k", 7) for i, t in enumerate(_texts())], SCHEMA)


def test_passages_equal_brute_force(documents):
    width = 12
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in _texts()]
    seen = Counter(tuple(w[i : i + width]) for w in words for i in range(len(w) - width + 1))
    got = {r.doc_id: r for r in remove_repeated_passages(documents, width, block_bytes=1500).collect()}
    assert len(got) == len(words)
    for doc, w in enumerate(words):
        gone = {k for i in range(len(w) - width + 1) if seen[tuple(w[i : i + width])] > 1 for k in range(i, i + width)}
        assert got[doc].kept == " ".join(x for i, x in enumerate(w) if i not in gone)
        assert (got[doc].n_words, got[doc].n_removed) == (len(w), len(gone))


def _lines_to_delete(texts: list[str | None]) -> dict[int, set[int]]:
    """Lines of three in a row that stand earlier too, unless the first copy of three others holds them."""
    places: dict[tuple, list] = {}
    for doc, text in enumerate(texts):
        lines = (text or "").split("\n")
        full = [i for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line)]
        for k in range(len(full) - 2):
            places.setdefault(tuple(lines[i] for i in full[k : k + 3]), []).append({(doc, i) for i in full[k : k + 3]})
    kept = set().union(*(runs[0] for runs in places.values() if len(runs) > 1))
    later = set().union(*(run for runs in places.values() for run in runs[1:])) - kept
    return {doc: {i for d, i in later if d == doc} for doc in range(len(texts))}


def test_first_copies_of_lines_stay_whole(spark):
    texts = ["a\na\na\na", "b\nc\nd", "b\nc\nd\ne", "c\nd\ne", "x\ny\nz\nx\ny\nz\nx"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    left = {r.doc_id: r.text for r in remove_repeated_lines(rows, min_lines=3).collect()}
    assert left == {0: "a\na\na", 1: "b\nc\nd", 2: "c\nd\ne", 3: "", 4: "x\ny\nz\nx"}


def test_lines_equal_brute_force(documents):
    texts = _texts()
    gone = _lines_to_delete(texts)
    left = remove_repeated_lines(documents, min_lines=3)
    assert left.columns == [*documents.columns, "n_lines", "n_removed"]
    for row in left.collect():
        text = texts[row.doc_id]
        want = None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone[row.doc_id])
        assert (row.text, row.n_removed) == (want, len(gone[row.doc_id]))


@pytest.mark.parametrize("distance", [4, 12])
def test_near_duplicates_equal_brute_force(documents, distance):
    rows = simhash.find_near_duplicates(documents, 4, distance).collect()
    prints = {r.doc_id: r.fp & (1 << 64) - 1 for r in rows}
    assert prints == {i: simhash.fingerprint((t or "").encode(), 4) for i, t in enumerate(_texts())}
    group = {i: i for i in prints}
    for _ in prints:  # smallest reachable id, by relaxation
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= distance)
    assert {r.doc_id: r.component_id for r in rows} == group


def test_large_groups_are_linked_without_all_pairs():
    import numpy as np

    rng = random.Random(5)
    prints = sorted({sum(1 << b for b in rng.sample(range(14), rng.randint(0, 9))) for _ in range(300)})
    forest = simhash._Forest()
    links = [pair for pair in simhash._ball_links(np.array(prints), np.arange(len(prints)), 1) if forest.join(*pair)]
    want = simhash._Forest()
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 1:
                want.join(i, j)
    assert len(links) < len(prints)
    assert [forest.root(i) for i in range(len(prints))] == [want.root(i) for i in range(len(prints))]


def test_contamination_equals_brute_force(spark, documents):
    texts = _texts()
    items = [("a", texts[2]), ("b", "W1, w2! zz"), ("c", texts[30][:80]), ("d", None), (None, texts[4]), ("e", "a B"), ("f", "...")]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows: dict[tuple, set] = {}
    for name, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 5) if w else 0):
            windows.setdefault(tuple(w[i : i + 6]), set()).update([name] if name else [])
    found = find_contamination(documents, spark.createDataFrame(items, "item_id string, text string"), 6, 0.05, 200, 3000)
    for row in found.collect():
        w, hit, names = words(texts[row.doc_id]), set(), set()
        for window, owners in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    names |= owners
        assert (row.n_words, row.n_hit, row["items"]) == (len(w), len(hit), sorted(names))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    assert remove_repeated_passages(none).count() == 0
    assert remove_repeated_lines(none).count() == 0
    assert simhash.find_near_duplicates(none).count() == 0
    assert find_contamination(none, none.selectExpr("doc_id as item_id", "text")).count() == 0
    assert not any(r.contaminated for r in find_contamination(documents, none.selectExpr("doc_id as item_id", "text")).collect())
