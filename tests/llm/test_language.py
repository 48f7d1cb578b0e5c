"""Language identification: held-out accuracy, mixtures and odd texts."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from attrition.llm.language import LanguageModel, gram_counts, identify_languages, learn_languages, letter_grams
from attrition.llm.queries import document_languages
from tests.conftest import data_root

# Invented sentences of everyday words, for training and for mixing.
WORDS = {"en": "the house and a garden with the old tree that we have seen when they were here",
         "de": "das haus und ein garten mit dem alten baum den wir gesehen haben als sie hier waren",
         "fr": "la maison et un jardin avec le vieil arbre que nous avons vu quand ils étaient ici"}


def test_mixtures_and_odd_texts(spark):
    train = spark.createDataFrame([(t, lang) for lang, t in WORDS.items()] + [("zzz", None), (None, "en")], "text string, lang string")
    model = learn_languages(train)
    assert model.languages == ["de", "en", "fr"]
    rows = [(1, WORDS["en"]), (2, (WORDS["de"] + ". ") * 20 + (WORDS["fr"] + ". ") * 10), (3, None), (4, " 12 !?"), (5, ""), (6, "é"), (7, "ab")]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, lang_pred string, id int")
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert len(got) == len(rows)
    assert (got[1].lang_pred, got[1].score, len(got[1].languages)) == ("en", 1.0, 1)
    assert [x.lang for x in got[2].languages] == ["de", "fr"] and 0.55 < got[2].score < 0.78
    assert {got[i].lang_pred for i in (3, 4, 5)} == {"und"}
    assert got[6].lang_pred in model.languages and got[7].lang_pred in model.languages
    nothing = learn_languages(train.where(F.lit(False)))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {None, "und"}
    assert identify_languages(docs.where(F.lit(False)), model).count() == 0
    assert sorted(r.row for r in identify_languages(docs, model, with_row=True).collect()) == sorted(docs.collect())


def test_grams_of_a_long_text_equal_those_counted_one_by_one():
    text = np.frombuffer(" ".join(WORDS.values()).encode() * 12_000, np.uint8)  # 3 MB
    bins, counts, _ = gram_counts(text, np.array([0, len(text)]))
    assert dict(zip(bins.tolist(), counts.tolist())) == Counter(letter_grams(text, np.array([0, len(text)]))[0].tolist())
    several = np.array([0, 0, 1, 50, 50, 2000])
    bins, counts, ends = gram_counts(text[:2000], several)
    for i in range(5):
        own = text[several[i]:several[i + 1]]
        plain = Counter(letter_grams(own, np.array([0, len(own)]))[0].tolist())
        assert dict(zip(bins[ends[i]:ends[i + 1]].tolist(), counts[ends[i]:ends[i + 1]].tolist())) == plain


def test_shares_are_the_most_likely_ones():
    rng = np.random.default_rng(3)
    likelihood = rng.dirichlet(np.full(1 << 16, 0.01), 2).T + 1e-7
    model = LanguageModel(["a", "b"], np.log(likelihood))
    for share in (0.2, 0.5, 0.9):
        grams = np.where(rng.random(3000) < share, *[rng.choice(1 << 16, 3000, p=x / x.sum()) for x in likelihood.T])
        bins, counts = np.unique(grams, return_counts=True)
        tried = np.arange(0.001, 1, 0.001)
        fits = np.log(likelihood[grams] @ np.array([tried, 1 - tried])).sum(axis=0)
        assert abs(model.shares(bins, counts, np.array([0, len(bins)]))[0, 0] - tried[fits.argmax()]) < 0.01


def test_labels_of_held_out_documents_are_not_used(spark, tmp_path):
    held = [i for i in range(200) if zlib.crc32(str(i).encode()) % 5 == 0]
    texts = list(WORDS.items())
    rows = [(i, texts[i % 3][1] if i % 10 else None, texts[i % 3][0]) for i in range(200)]
    found = []
    for name, label in (("right", None), ("wrong", "xx")):
        docs = [(i, t, label if label and i in held else lang) for i, t, lang in rows]
        spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(str(tmp_path / name / "documents.parquet"))
        found.append(sorted(document_languages(spark, str(tmp_path / name)).collect()))
    assert found[0] == found[1] and [r.doc_id for r in found[0] if r.held_out] == held
    assert all(r.lang_pred == ("und" if t is None else lang) for r, (_, t, lang) in zip(found[0], rows))


def test_held_out_accuracy(spark):
    path = os.path.join(data_root(), "sf0.01", "documents.parquet")
    docs = spark.read.parquet(path).withColumn("held", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = learn_languages(docs.where(~F.col("held")))
    held = docs.where("held and lang is not null")
    right = identify_languages(held, model).join(held.select("doc_id", "lang"), "doc_id")
    row = right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()
    assert row[0] > 0.97
