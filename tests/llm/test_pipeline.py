"""Each stage of the corpus pipeline on documents that share ids or have none.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

ITEM = "which of these seven rivers runs north through the old town before noon"
SCHEMA = "doc_id long, text string, lang string, n_chars long, n_removed string"


def _prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _run(spark, step, texts, tables):
    docs = spark.createDataFrame([(doc_id, text, "en", len(text or ""), "x") for doc_id, text in texts], SCHEMA)
    left = step(spark, docs, tables)
    assert left.columns == docs.columns
    rows = left.collect()
    assert all(r["lang"] == "en" and r["n_removed"] == "x" and r["n_chars"] == len(r["text"] or "") for r in rows)
    return sorted(((r["doc_id"], r["text"]) for r in rows), key=str)


def test_each_text_of_a_shared_id_is_judged_by_itself(spark, tables):
    good = [(7, _prose(1)), (None, _prose(2)), (8, _prose(3))]
    low = [(7, "too short"), (None, "short"), (9, None)]
    assert _run(spark, corpus_pipeline.drop_low_quality, good + low, tables) == sorted(good, key=str)
    hit = [(7, f"{_prose(4)} {ITEM}"), (None, f"{ITEM} {_prose(5)}")]
    assert _run(spark, corpus_pipeline.drop_contaminated, good + hit, tables) == sorted(good, key=str)


def test_one_row_of_each_group_of_copies_stays(spark, tables):
    texts = [(7, _prose(1)), (7, _prose(1)), (None, _prose(1)), (8, _prose(1) + " end"), (7, _prose(2)), (None, _prose(3))]
    left = _run(spark, corpus_pipeline.drop_near_duplicates, texts, tables)
    assert len(left) == 3 and {text.removesuffix(" end") for _, text in left} == {_prose(1), _prose(2), _prose(3)}


def test_repeated_lines_go_and_other_columns_stay(spark, tables):
    line = "one line that many of these documents have"
    texts = [(1, f"{line}\n{_prose(1)}"), (2, f"{_prose(2)}\n{line}"), (3, line), (2, _prose(3)), (4, None)]
    left = _run(spark, corpus_pipeline.drop_repeated_lines, texts, tables)
    assert left == sorted([texts[0], (2, _prose(2)), texts[3], texts[4]], key=str)


def test_packed_sequences_hold_every_document(spark, tables):
    docs = spark.createDataFrame([(1, _prose(1)), (2, None)], "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.pack_sequences(spark, docs, tables).collect()} == {1, 2}
