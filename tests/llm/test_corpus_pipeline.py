"""What the stages of the corpus preparation keep and drop, on small made-up corpora."""

from __future__ import annotations

import pytest

import corpus_pipeline
from encore.runtime import pin
from tests.llm.helpers import words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score double, rejected string, lang_pred int, _bad int, _site int"


def corpus(spark, rows):
    """Documents with further columns whose names the operators use too."""
    return spark.createDataFrame([(k, text, lang, source, len(text or ""), 0.5, "no", 1, 2, 3) for k, text, lang, source in rows], SCHEMA)


@pytest.fixture
def root(spark, tmp_path):
    quoted = words(900, 40)
    rows = [(k, f"site menu {k % 2}\n{words(k, 60)}", "aa", f"site{k % 2}") for k in range(60)]
    rows += [
        (100, words(1000, 80), "aa", None), (101, words(1000, 80), "aa", None), (102, words(1000, 79), "aa", None),
        (103, f"{words(5, 50)} {quoted} {words(6, 50)}", "aa", None),
        (104, None, None, None), (105, "12 % 34", None, None), (106, "\u0416\u0449\u042b " * 60, None, None),
    ]
    corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, quoted), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_does_its_part(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    left = [{r.doc_id for r in docs.collect()}]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = pin(stage(spark, docs, root))
        assert docs.schema == spark.read.parquet(f"{root}/documents.parquet").schema, name
        left.append({r.doc_id for r in docs.collect()})
    gone = [before - after for before, after in zip(left, left[1:])]
    assert gone == [{104, 105, 106}, set(), {101, 102}, {103}]
    texts = {r.doc_id: r for r in docs.collect()}
    assert texts[7].text == words(7, 60) and texts[7].n_chars == len(texts[7].text) and texts[7].score == 0.5
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert pieces.count() == docs.count() and pieces.where("not round_trip or n_pieces = 0").isEmpty()


def test_an_empty_corpus_stays_empty(spark, root, tmp_path):
    folder = str(tmp_path / "none")
    spark.read.parquet(f"{root}/documents.parquet").where("false").write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{root}/benchmark.parquet").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
