"""Source divergences, fill-in-the-middle texts and URL filters against plain versions.  All texts and URLs are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from panelkit.llm.divergence import shares, source_divergences
from panelkit.llm.middles import RankIndex, move_middles, restored_text
from panelkit.llm.urls import canonical_url, filter_urls

WORDS = ["the", "The", "und", "été", "a1b", "x", "ÉTÉ", "zoo", "naïve", "and,then"]


def _documents(n: int, seed: int = 3) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for doc_id in range(n):
        lang, source = rng.choice(["en", "en", "de", None, "xx"]), rng.choice(["s1", "s1", "s1", "s2", "s3", None, ""])
        # "xx" holds texts too few and different to keep a word.
        words = [f"only{doc_id:b}".replace("0", "o").replace("1", "l")] if lang == "xx" else rng.choices(WORDS, k=rng.randint(0, 30))
        rows.append((doc_id, " ".join(words) if words else rng.choice([None, ""]), lang, source, "extra"))
    return rows + rows[:5]


def _plain_divergences(rows: list[tuple], top: int) -> set[tuple]:
    docs = [(lang or "", source or "", Counter(
        w.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
        for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    )) for _, text, lang, source, _ in rows]
    result = set()
    for lang in {d[0] for d in docs}:
        mine = [d for d in docs if d[0] == lang]
        seen = Counter(w for _, _, words in mine for w in words)
        kept = [w for w, n in seen.items() if n >= 3]

        def p(words: Counter, kept: list = kept) -> dict:
            whole = sum(words[w] for w in kept) + len(kept)
            return {w: 1 + 10**9 * (words[w] + 1) // whole for w in kept}

        counts = {s: sum((d[2] for d in mine if d[1] == s), Counter()) for s in {d[1] for d in mine}}
        shares_of, q = {s: p(c) for s, c in counts.items()}, p(sum(counts.values(), Counter()))
        for s, mine_p in shares_of.items():
            pairs = [(sum((mine_p[w] - o[w]) ** 2 // o[w] for w in kept), t) for t, o in shares_of.items() if t != s]
            terms = [((mine_p[w] - q[w]) ** 2 // q[w], w) for w in kept if counts[s][w] and mine_p[w] > q[w]]
            for part, values in (("pair", pairs), ("term", terms)):
                ranked = sorted(values, key=lambda v: (-v[0], v[1].encode()))
                result |= {(lang, s, part, item, v, k) for k, (v, item) in enumerate(ranked, 1) if part == "pair" or k <= top}
    return result


@pytest.mark.parametrize(("n", "top", "most"), [(150, 200, 300_000), (150, 2, 10), (0, 200, 10)])
def test_divergences_equal_a_plain_count(spark, n, top, most):
    rows = _documents(n) if n else []
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, term string").repartition(5)
    found = source_divergences(documents, top_terms=top, most_counts=most).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == _plain_divergences(rows, top)


def test_shares_are_exact_for_very_large_counts():
    counts, whole = [0, 1, 10**15 // 3, 8 * 10**15], 8 * 10**15 + 7
    assert shares(np.array(counts), np.int64(whole)).tolist() == [1 + 10**9 * (c + 1) // whole for c in counts]


def test_rank_index_is_exact():
    rng = np.random.default_rng(1)
    for steps in (rng.integers(1, 90, 5000), rng.integers(1, 10, 300) ** 7, np.full(1000, 5), np.array([3])):
        offsets = np.concatenate(([0], np.cumsum(steps)))
        index = RankIndex(offsets)
        assert (index.offsets(np.arange(len(offsets))) == offsets).all()
    assert len(RankIndex(np.arange(0, 5000, 5)).starts) == 1


def _plain_middle(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(units)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 50:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_equal_a_plain_version_and_come_back(spark):
    rng = random.Random(5)
    pieces = ["a", "\n", "\n\n", "é", "𝄞", "<", "<P", "S>", "\r", "word ", "line\n"]
    texts = [None, "", "\n", "no end", "with <M> mark", "long line " * 200_000 + "\nend", "x\n" * 300_000]
    texts += ["".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(400)]
    rows = [(doc_id, text, "extra") for doc_id, text in enumerate(texts)] + [(None, "a\nb\nc", "extra"), (3, "no end", "extra")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, output string")
    moved = move_middles(documents).withColumn("restored", restored_text("output", "form")).collect()
    assert sorted((tuple(r)[:6] for r in moved), key=str) == sorted((_plain_middle(i, t) for i, t, _ in rows), key=str)
    assert sorted(r.restored for r in moved) == sorted(t or "" for _, t, _ in rows)
    assert move_middles(documents.limit(0)).count() == 0
    assert {r.form for r in move_middles(documents, rate=0).collect()} == {"plain"}


RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]


def test_urls_are_judged_by_the_longest_rule_then_the_list(spark):
    want = {
        "http://Example.COM/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/1?x=/fr/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.www.example.com/en/#a": ("m.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://a.net/es": ("a.net", "/es", None, "allow"),
        "http://a.net/es/://b.com/": ("a.net", "/es/://b.com/", "net/es/", "block"),
        "https://www.a.org/list/?utm_source=x&b=2&a=1#top": ("www.a.org", "/list/", None, "block"),
        "https://a.org/list?b=2&a=1": ("a.org", "/list", None, "block"),
        "https://a.org/list?b=2": ("a.org", "/list", None, "allow"),
        "mailto:a.com/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "extra") for i, url in enumerate([*want, None])], "page_id bigint, url string, rule string")
    listed = spark.createDataFrame([("http://a.org/list?a=1&b=2",), ("http://a.org/list?a=1&b=2",), ("http://example.com/x",), (None,)], "url string")
    judged = filter_urls(pages, RULES, listed).collect()
    assert len(judged) == len(want) + 1
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judged} == want
    assert filter_urls(pages.limit(0), RULES, listed).count() == 0
    assert filter_urls(pages, [], listed.limit(0)).where("verdict = 'block' or rule is not null").count() == 0


@pytest.mark.parametrize("most_blocks", [1, 1 << 19])
def test_an_overfull_filter_changes_no_verdict(spark, most_blocks):
    pages = spark.range(3000).selectExpr("id as page_id", "concat('http://a', id % 50, '.org/', id) as url")
    listed = pages.where("page_id % 3 = 0").select("url")
    blocked = filter_urls(pages, RULES, listed, most_blocks).where("verdict = 'block'")
    assert sorted(r.page_id for r in blocked.collect()) == list(range(0, 3000, 3))
    assert pages.select(canonical_url("url")).first()[0] == "a0.org/0"
