"""Stages of the text corpus pipeline on small tables made up for the tests."""

from collections import Counter

import corpus_pipeline
from bizlens.llm import ngram_join


def test_copies_with_a_few_changed_words_go(spark):
    text = [f"word{i}" for i in range(100)]
    near = ["other" if i in (30, 60) else w for i, w in enumerate(text)]
    far = ["other" if i in (20, 40, 60, 80) else w for i, w in enumerate(text)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([text, near, far])], "doc_id long, text string")
    assert ngram_join.link_documents(docs).select("component").distinct().count() == 3
    assert {r["doc_id"] for r in corpus_pipeline.deduplicate_stage(spark, docs, "").collect()} == {0, 2}


def test_sources_meet_their_targets_where_ids_are_missing_or_shared(spark):
    rows = [(None if i % 2 else 7, f"text{i} " * 10, "a" if i < 40 else "b") for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_stage(spark, docs, "").collect()
    assert Counter(r["source"] for r in mixed) == {"a": 80, "b": 160}
    assert set(Counter(r["text"] for r in mixed if r["source"] == "a").values()) == {2}
    assert set(Counter(r["text"] for r in mixed if r["source"] == "b").values()) == {1}
