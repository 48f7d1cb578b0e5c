"""The corpus pipeline and each of its stages on small invented documents."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


def sentence(seed, n=80):
    """Words that no other seed has."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Clean texts, a near copy, a repeated passage, texts without words, a repeated row and nulls in every column."""
    passage = sentence("shared", 60)
    texts = {1: sentence(1), 2: sentence(2) + "\n" + passage, 3: sentence(3) + "\n" + passage + "\n" + sentence(33), 4: sentence(4, 40),
             5: sentence(4, 40) + " more", 6: None, 7: "", 8: " 12 !? ", 9: sentence(9, 3000), 10: "short"}
    rows = [(i, t, "en", "web" if i % 2 else "books", len(t or ""), "x") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[9], (11, sentence(11), None, None, None, None), (None, sentence(12), "en", "web", 5, None)], SCHEMA)


def texts_of(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


def test_texts_in_no_language_go(spark, docs):
    kept = pipeline.keep_identified(spark, docs, "")
    assert kept.columns == docs.columns
    assert texts_of(kept) == texts_of(docs.where("doc_id is null or doc_id not in (6, 7, 8)"))
    assert {r.lang for r in kept.collect()} == {"en"}


def test_repeated_passages_are_cut_from_the_later_text(spark, docs):
    kept = pipeline.cut_repeated_passages(spark, docs, "")
    assert kept.columns == docs.columns
    got, before = dict(texts_of(kept)), dict(texts_of(docs))
    assert sentence("shared", 60) not in got[3] and got[3].split() == (sentence(3) + " " + sentence(33)).split()
    assert {i: t for i, t in got.items() if i != 3} == {i: t for i, t in before.items() if i != 3}


def test_one_document_of_each_group_stays(spark, docs):
    kept = pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert texts_of(kept) == texts_of(docs.where("doc_id is null or doc_id <> 5"))


def test_mix_repeats_whole_documents(spark, docs):
    mixed = pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    assert set(texts_of(mixed)) <= set(texts_of(docs))
    assert texts_of(mixed) == texts_of(pipeline.mix_sources(spark, docs.repartition(5), ""))


def test_empty_table(spark, docs):
    for _, stage in pipeline.STAGES[:-1]:
        assert stage(spark, docs.where(F.lit(False)), "").count() == 0


def test_whole_pipeline(spark, docs, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs.where("doc_id is not null").dropDuplicates(["doc_id"]).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} <= {1, 2, 3, 4, 9, 10, 11} and len(pieces) > 3
    places = defaultdict(list)
    for r in pieces:
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 1024
