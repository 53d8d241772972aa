"""Operators that look at one text at a time: exact counts, round trips and held-out rows. All texts are made up."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random

import numpy as np
import pytest

from panelkit.llm import pieces as p
from panelkit.llm import warc
from panelkit.llm.language import draw_texts, identify_languages, train_language_model
from panelkit.llm.licenses import TEMPLATES, Templates, align, scan_licenses
from panelkit.llm.quality import find_outliers
from panelkit.llm.text import alnum
from panelkit.llm.toxicity import KINDS, ToxicityModel, draw_labelled, score_toxicity, train_toxicity_model

WORDS = {
    "en": "the house stands near water and people walk there with their children every morning".split(),
    "de": "das Haus steht nahe am Wasser und die Leute gehen dort jeden Morgen mit ihren Kindern".split(),
    "fr": "la maison est près de l'eau et les gens y marchent chaque matin avec leurs enfants".split(),
}


def _prose(lang: str, rng: random.Random, n: int = 60) -> str:
    return " ".join(rng.choices(WORDS[lang], k=n))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, _prose(lang, rng, 12), lang, "s", 1.0) for i, lang in enumerate(list(WORDS) * 40)]
    schema = "doc_id bigint, text string, lang string, source string, score double"
    model = train_language_model(spark.createDataFrame(rows[:90], schema))
    odd = [(900, None, "en", None, None), (901, "", "en", None, None), (902, "12 !?", None, None, None)]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows[90:] + odd, schema), model).collect()}
    assert all(got[i].lang_pred == lang and 0 <= got[i].score <= 1 for i, _, lang, *_ in rows[90:])
    assert all(got[i].lang_pred == "und" and got[i].ambiguous for i in (900, 901, 902))
    empty = train_language_model(spark.createDataFrame([], schema))
    assert identify_languages(spark.createDataFrame(rows[:1], schema), empty).first().lang_pred == "und"


def test_copies_of_a_text_count_once_in_the_training_sample(spark):
    """A text repeated 20,000 times, among others: the driver gets about as many rows as asked for."""
    copies = spark.range(20_000).selectExpr("'one text over and over' as text", "'en' as lang")
    others = spark.range(2_000).selectExpr("concat('text number ', conv(id, 10, 36), ' of many') as text", "'en' as lang")
    drawn = draw_texts(copies.union(others), max_rows=100)
    assert 60 < drawn.count() < 140


def test_only_letters_make_a_language(spark):
    model = train_language_model(spark.createDataFrame([("some words here", "en"), ("und noch mehr", "de")] * 5, "text string, lang string"))
    assert model.predict(["½ ² ③ _ 12", "é"])[0] == ["und", model.predict(["é"])[0][0]] and model.predict(["é"])[0] != ["und"]


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, _prose("en", rng) + (f". You are {rng.choice(['zorgish', 'a blatherer'])}." if i % 4 == 0 else "."), int(i % 4 == 0)) for i in range(400)]
    model = train_toxicity_model(spark.createDataFrame(rows[:300], "doc_id bigint, text string, toxic int"))
    odd = [(900, None, None), (901, "", None)]
    got = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(rows[300:] + odd, "doc_id bigint, text string, toxic int"), model).collect()}
    assert all((got[i] >= 0.5) == bool(toxic) for i, _, toxic in rows[300:])
    assert got[900] == got[901] == min(got.values())


def test_long_clauses_are_read_whole():
    model = ToxicityModel({b"zorg": 3.0}, np.zeros(KINDS + 1))
    far = b" word" * 200
    for text, kind, value in ((b"not" + far + b" zorg", 2, 3), (b"A. you" + far + b" kill", 9, 1), (b"not." + far + b" zorg. not", 0, 3)):
        assert np.flatnonzero(model.clauses(text)).tolist() == [kind] and model.clauses(text)[kind] == value


def test_word_order_decides_what_an_insult_counts():
    """The same words in another order: denied or not, reported or not, aimed at someone or not."""
    weights = np.array([1.0 * (1.5 if k & 1 else 1) * (0.3 if k & 2 else 1) * (0.5 if k & 4 else 1) for k in range(KINDS)] + [-3.0])
    model = ToxicityModel({b"zorg": 3.0}, weights)

    def kinds(text: bytes) -> list[int]:
        return np.flatnonzero(model.clauses(text)).tolist()

    assert (kinds(b"you are not zorg"), kinds(b"you are zorg, not me")) == ([3], [1])
    assert (kinds(b"she said you are zorg"), kinds(b"you are zorg and she said nothing")) == ([5], [1])
    assert (kinds(b"that zorg of you"), kinds(b"that zorg weather makes one sad about you")) == ([1], [0])
    assert (kinds(b"i will kill you"), kinds(b"i will kill all these long boring hours with you")) == ([9], [])
    assert model.score(b"you are zorg, not me") > model.score(b"me, you are not zorg")
    assert model.score(b"you are zorg and she said nothing") > model.score(b"she said nothing and you are zorg")


def test_labelled_texts_are_drawn_by_class(spark):
    documents = spark.createDataFrame([(i, f"text {i}", "x") for i in range(3000)], "doc_id bigint, text string, toxic string")
    labels = [(i, int(i % 10 == 0)) for i in range(3000)] + [(1, None), (2, 7), (None, 1), (9999, 1)]
    labels = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    assert draw_labelled(documents, labels, max_rows=10_000).count() == 3000
    few = [r.toxic for r in draw_labelled(documents, labels, max_rows=400).collect()]
    assert 140 < sum(few) < 260 and 140 < len(few) - sum(few) < 260
    assert draw_labelled(documents, labels.limit(0)).count() == 0


def test_outliers_stand_apart_from_their_group(spark):
    rng = random.Random(3)
    rows = [(i, _prose("en", rng), "en", None) for i in range(120)]
    rows += [(500, "### $$$ %%% x&&& " * 30, "en", None), (501, None, "en", None), (502, "", None, None)]
    got = {r.doc_id: r for r in find_outliers(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).collect()}
    assert [i for i, r in got.items() if r.outlier] == [500]
    assert (got[501].n_words, got[500].n_symbols, got[500].word_chars) == (0, 360, 390)


def test_outliers_of_a_tight_group(spark):
    rng = random.Random(5)

    def text(least: int, most: int) -> str:
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(least, most))) for _ in range(200))

    rows = [(i, text(3, 7), "en", "s") for i in range(150)]
    rows += [(500, text(5, 10), "en", "s")]  # words 1.5 times as long
    rows += [(501, text(3, 7) + "!", "en", "s")]  # one mark is no outlier, though no other text has any
    got = find_outliers(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string"))
    assert [r.doc_id for r in got.filter("outlier").collect()] == [500]


def test_archives_round_trip_and_salvage(spark, scratch_dir):
    large = "<p>é" + "x" * 2000
    pages = [(1, "http://a/1", large), (2, None, large), (3, "http://a/3", "small"), (4, "u", "small"), (5, "u", None), (None, "u", "WARC/1.1")]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(1)
    warc.write_archives(frame, f"{scratch_dir}/warc")
    rows = warc.read_archives(spark, f"{scratch_dir}/warc").collect()
    assert [r.error for r in rows] == [None] * 6
    got = {r.record_id: r for r in rows}
    assert got["<urn:page:1>"].record_type == "revisit" and got["<urn:page:1>"].refers_to == "<urn:page:2>"
    assert got["<urn:page:1>"].payload_digest == got["<urn:page:2>"].payload_digest
    assert bytes(got["<urn:page:2>"].payload).decode() == large and got["<urn:page:4>"].record_type == "response"

    part = next(f for f in os.listdir(f"{scratch_dir}/warc") if f.startswith("part"))
    with open(f"{scratch_dir}/warc/{part}", "rb") as file:
        content = file.read()
    whole = [x for x in warc.salvage(content)]
    for data, step in ((content, 1), (gzip.decompress(content), 0)):  # compressed by record, and plain
        records = [x for x in warc.salvage(data)]
        assert len(records) == len(whole)
        first, end = records[2][0], records[2][1]
        damaged = bytearray(data)
        damaged[(first + end) // 2 + 20 * step] ^= 0xFF  # deliberately damaged
        found = list(warc.salvage(bytes(damaged)))
        assert sum(error is None for _, _, error, _ in found) == len(whole) - 1
        assert [a for a, _, error, _ in found if error] == [first]


def _record(number: int, body: bytes) -> bytes:
    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
    head = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <{number}>\r\nWARC-Block-Digest: sha1:{digest}\r\nContent-Length: {len(body)}"
    return head.encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


@pytest.mark.parametrize("level", [0, 6])
def test_salvage_inside_a_member_of_many_records(level):
    rng = random.Random(6)
    records = [_record(i, rng.randbytes(20_000).hex().encode()) for i in range(9)]
    after = gzip.compress(_record(9, b"next member"), level)

    def read(content: bytes) -> tuple[list[str], int]:
        rows = list(warc.salvage(content))
        assert all(0 <= first <= end <= len(content) for first, end, _, _ in rows)
        return [r["record_id"][1:-1] for *_, r in rows if r], sum(error is not None for _, _, error, _ in rows)

    whole = gzip.compress(b"".join(records), level)
    assert read(whole + after) == (list("0123456789"), 0)
    # All damage below is made up for the test: a wrong block, a cut, a changed byte, a wrong checksum.
    wrong = [*records[:4], records[4][:-5] + b"x\r\n\r\n", *records[5:]]
    assert read(gzip.compress(b"".join(wrong), level) + after) == (list("012356789"), 1)
    cut = len(whole) * 11 // 18
    assert read(whole[:cut]) == (list("01234"), 1)
    ids, gaps = read(whole[:cut] + after)
    assert ids == list("012349") and gaps
    changed = bytearray(whole)
    changed[cut] ^= 0xFF
    ids, gaps = read(bytes(changed) + after)
    assert ids[:5] == list("01234") and ids[-1] == "9" and "5" not in ids and len(set(ids)) == len(ids) and gaps
    assert read(whole[:-8] + bytes(8) + after) == (list("0123456789"), 1)
    assert read(whole[:-8] + after) == (list("0123456789"), 1)
    assert read(gzip.compress(b"no record", level) + after) == (["9"], 1)


def test_patience_alignment_and_licenses():
    assert align([1, 2, 3, 9, 4, 5], [1, 2, 3, 4, 5]) == [(0, 0), (1, 1), (2, 2), (4, 3), (5, 4)]
    assert align([], [1]) == align([7, 7], [1, 2]) == []
    templates = Templates()
    for name, text in TEMPLATES:
        assert name in [f["license"] for f in templates.scan(f"some words\n{text}\nmore words".encode(), 0.8)]
    twice = b"Released under the MIT License. " + b"word " * 50 + b"Released under the MIT License."
    assert [f["license"] for f in templates.scan(twice, 0.8)] == ["MIT", "MIT"]
    assert templates.scan(b"", 0.8) == templates.scan(b"the license of the house", 0.8) == []


def test_every_copy_of_a_repeated_notice_is_found():
    templates = Templates()
    for name, text in TEMPLATES:
        size = len(alnum(text.encode()).split())
        found = templates.scan(" ".join([text] * 5).encode(), 0.8)
        assert [(f["license"], f["first"], f["end"]) for f in found] == [(name, i * size, (i + 1) * size) for i in range(5)]


@pytest.fixture(scope="module")
def vocabulary() -> p.Pieces:
    return p.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_empty_tables(spark, vocabulary, scratch_dir):
    none = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, toxic int")
    assert scan_licenses(none).count() == 0
    assert find_outliers(none).count() == 0
    assert score_toxicity(none, train_toxicity_model(none)).count() == 0
    assert p.decode_pieces(p.encode_pieces(none, vocabulary), vocabulary).count() == 0
    warc.write_archives(none.selectExpr("doc_id as page_id", "text as url", "text as html"), f"{scratch_dir}/warc")
    assert warc.read_archives(spark, f"{scratch_dir}/warc").count() == 0


def test_chunked_encoding_is_as_good_as_one_pass_and_decodes(spark, vocabulary):
    rng = random.Random(4)
    texts = [_prose("fr", rng, 30), "x" * 90, "a" + " " * 70 + "b", "𐍈é" * 30, "\n\tq  ", " lead", None, "", _prose("de", rng, 5)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, texts[0]])], "doc_id bigint, text string")
    for size in (17, 40, 10_000):
        encoded = p.encode_pieces(rows, vocabulary, chunk_chars=size)
        got = {r.doc_id: r for r in p.decode_pieces(encoded, vocabulary).collect()}
        assert len(got) == len(texts) + 1
        for i, text in enumerate(texts):
            assert got[i].text == (text or "")
            flat = p._escape(text or "")
            assert got[i].score == pytest.approx(vocabulary.reach(flat, 0, len(flat))[len(flat)], rel=1e-5)


def test_suffix_products():
    rng = np.random.default_rng(0)
    stack = rng.integers(-9, 9, (7, 3, 3)).astype(float)
    want = [stack[-1]]
    for m in stack[-2::-1]:
        want.append(p.max_plus(m, want[-1]))
    assert (p.suffix_products(stack) == np.array(want[::-1])).all()
