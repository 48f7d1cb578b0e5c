"""Similarity groups against a comparison of all pairs of sets."""

from __future__ import annotations

import random
import re

import pytest

from attrition.llm.jaccard_join import similar_texts


def brute_force(rows, width, percent):
    sets = {}
    for key, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        n = max(len(words) - width + 1, min(1, len(words)))
        sets[key] = {tuple(words[i:i + width]) for i in range(n)}
    component = {key: key for key in sets}

    def root(x):
        while component[x] != x:
            x = component[x]
        return x

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            union = len(sets[a] | sets[b])
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * union:
                x, y = sorted((root(a), root(b)))
                component[y] = x
    return {(key, len(sets[key]), root(key)) for key in sets}


def made_up_texts():
    """Invented texts: chains of growing edits, exact copies, shared passages, tiny and odd texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeE") for _ in range(rng.randint(1, 5)))
    texts = [None, "", " \t\n", "One", "one", "two words", "TWO  words", "é à ü", "a b c", "a b c d"]
    passage = " ".join(word() for _ in range(60))
    for _ in range(12):
        words = [word() for _ in range(rng.choice([8, 15, 40, 120, 300]))]
        for _ in range(rng.randint(1, 8)):
            texts.append(" ".join(words))
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                words[rng.randrange(len(words))] = word()
    texts += [passage + " " + " ".join(word() for _ in range(rng.randint(1, 40))) for _ in range(30)]
    hub = [word() for _ in range(80)]
    for i in range(25):
        copy = list(hub)
        copy[3 * i] = "x" + copy[3 * i]
        texts.append(" ".join(copy))
    texts.append(" ".join(hub))
    rng.shuffle(texts)
    return [(7 * i + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80), (2, 60)])
def test_groups_equal_all_pairs(spark, width, percent):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {tuple(r) for r in similar_texts(docs, words=width, percent=percent).collect()}
    assert got == brute_force(rows, width, percent)


def test_empty_table_clashing_columns_and_null_ids(spark):
    schema = "doc_id long, text string, id string, component string, signature int"
    assert similar_texts(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "same words here", "x", None, 1), (4, "same words here", None, "y", 2), (2, "same words here", "", "", 3)]
    got = {tuple(r) for r in similar_texts(spark.createDataFrame(rows, schema)).collect()}
    assert got == {(None, 1, None), (4, 1, 2), (2, 1, 2)}
