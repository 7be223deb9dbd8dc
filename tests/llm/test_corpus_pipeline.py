"""Filtering stages decide for each row, also when rows share an id or lack one."""

from __future__ import annotations

import random

import corpus_pipeline


def _texts(count):
    rng = random.Random(6)
    return [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(count)]


def _rows(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    a, b, c, d = _texts(4)
    rows = [(5, a), (5, a), (7, a), (None, a), (5, b), (None, c), (None, c), (None, d), (8, d), (9, None), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert _rows(kept) == sorted([(5, a), (5, b), (None, c), (8, d), (9, None)], key=str)


def test_a_clean_row_does_not_bring_back_others_of_its_id(spark, tmp_path):
    clean, passage, other = _texts(3)
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(5, clean), (5, passage), (None, other), (None, f"{other} {passage}"), (6, clean), (6, clean)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.leave_out_benchmark_passages(spark, docs, str(tmp_path))
    assert _rows(kept) == sorted([(5, clean), (None, other), (6, clean), (6, clean)], key=str)


def test_a_good_row_does_not_bring_back_poor_ones_of_its_id(spark, tmp_path):
    # Deliberately corrupted text, made up for the test: every word of a poor document ends in marks.
    good = _texts(300)
    poor = [" ".join(w + "%%%" for w in t.split()) for t in _texts(600)[300:]]
    rows = [*enumerate(good), *enumerate(poor, 300)]
    labels = [(k, int(k < 300)) for k, _ in rows]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    shared = [(900, good[0]), (900, poor[0]), (None, good[1]), (None, poor[1])]
    docs = spark.createDataFrame(rows + shared, "doc_id bigint, text string")
    kept = _rows(corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path)))
    assert [r for r in kept if r[0] in (900, None)] == sorted([shared[0], shared[2]], key=str)
