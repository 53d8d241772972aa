"""Stages of the corpus pipeline on repeated rows and rows without an id. All texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline


def _text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(60))


def test_repeated_rows_and_rows_without_id(spark, scratch_dir):
    spark.createDataFrame([("q1", _text(1))], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(1, _text(2)), (1, _text(2)), (2, _text(3)), (None, _text(4)), (None, _text(4)), (None, _text(1)), (3, _text(1))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    single = corpus_pipeline.one_of_each(spark, docs, scratch_dir).collect()
    assert sorted(r.text for r in single) == sorted(_text(i) for i in (1, 2, 3, 4))
    clean = corpus_pipeline.unseen_benchmarks(spark, docs, scratch_dir).collect()
    assert sorted(map(tuple, clean), key=str) == sorted(rows[:5], key=str)
