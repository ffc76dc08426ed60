"""Stages of the corpus pipeline on small made-up tables with NULL and repeated doc_ids."""

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed: int, n: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(n))


def _docs(spark, rows):
    return spark.createDataFrame([(doc, text, "en", "web", len(text)) for doc, text in rows], SCHEMA).repartition(3)


def _rows(df):
    return Counter((r["doc_id"], r["text"]) for r in df.collect())


#: Two rows without a doc_id, two texts under one doc_id, and one row on its own.
DISTINCT = [(None, _text(1)), (None, _text(2)), (5, _text(3)), (5, _text(4)), (6, _text(5))]


@pytest.mark.parametrize("stage", [corpus_pipeline.one_of_each_group, corpus_pipeline.new_passages])
def test_clean_rows_pass_whatever_their_doc_id(spark, stage):
    docs = _docs(spark, DISTINCT)
    got = stage(spark, docs, "")
    assert got.columns == docs.columns and _rows(got) == Counter(DISTINCT)


def test_one_copy_stays_of_rows_alike_in_doc_id_and_text(spark):
    docs = _docs(spark, [*DISTINCT, *[(7, _text(6))] * 4, (None, _text(5)), (9, _text(5))])
    assert _rows(corpus_pipeline.one_of_each_group(spark, docs, "")) == Counter([*DISTINCT, (7, _text(6))])


def test_passages_go_from_all_copies_but_the_first(spark):
    docs = _docs(spark, [*DISTINCT, *[(7, _text(6))] * 4, (7, _text(6) + _text(7))])
    got = corpus_pipeline.new_passages(spark, docs, "").collect()
    assert sum(_text(6)[:150] in r["text"] for r in got) == 1
    assert sum(_text(7)[-150:] in r["text"] for r in got) == 1
    assert len(got) in (len(DISTINCT) + 1, len(DISTINCT) + 2) and all(r["n_chars"] == len(r["text"]) for r in got)


def test_each_row_is_weighed_once(spark):
    # One source has its own words as target, so each row is taken once.
    rows = [*DISTINCT, *[(7, _text(6))] * 4]
    assert _rows(corpus_pipeline.weighted_sources(spark, _docs(spark, rows), "")) == Counter(rows)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_columns_of_any_name_pass(spark, stage):
    names = ["score", "known", "lang_pred", "kept", "copies", "copy", "key", "row", "place"]
    # The same words in another order each time: one language, but no passage twice.
    words, draw = _text(1).split(), random.Random(3)
    docs = _docs(spark, [(i, " ".join(draw.sample(words, 60))) for i in range(5)]).selectExpr("*", *[f"'own {n}' as {n}" for n in names])
    got = stage(spark, docs, "")
    assert got.columns == docs.columns and sorted(map(tuple, got.collect())) == sorted(map(tuple, docs.collect()))
