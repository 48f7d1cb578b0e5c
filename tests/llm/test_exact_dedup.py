"""Exact copies against a plain grouping of normalised texts, and the hash function against its promise."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from attrition.llm.exact_dedup import build_index, distinct_digests, exact_copies, new_texts, perfect_hash, slots, text_digests
from attrition.session import materialize


def plain(rows):
    groups = defaultdict(list)
    for key, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(key)
    out = []
    for text, keys in groups.items():
        keep = min((k for k in keys if k is not None), default=None)
        out += [(k, keep, len(keys), k == keep, hashlib.sha256(text.encode()).hexdigest()) for k in keys]
    return sorted(out, key=repr)


def invented_texts():
    """Made-up texts: copies, copies but for white space, null, empty and long ones."""
    rng = random.Random(4)
    texts = [None, "", " ", "\t\n", "a b", "a  b", "a b", " a b", "A b", "é\x0bx", "é x", "long " * 50_000, "long\t" * 50_000]
    texts += [f"word {rng.randrange(150)}" for _ in range(400)] + ["one of very many copies"] * 300
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("earlier", ["id < 350", "id % 7 = 0", "id < 0", "id >= 0"])
def test_copies_equal_plain_groups(spark, earlier):
    rows = invented_texts() + [(None, "a b"), (None, "only without id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert sorted(map(tuple, exact_copies(docs, F.expr(earlier)).collect()), key=repr) == plain(rows)


def test_empty_table_and_clashing_columns(spark):
    schema = "doc_id long, text string, id string, digest string, copies int, shard int"
    assert exact_copies(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    rows = [(5, "x  y", "1", None, 3, 1), (3, "x y", None, "", 3, 1)]
    got = exact_copies(spark.createDataFrame(rows, schema), F.expr("id = 5")).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in got} == {(5, 3, 2, False), (3, 3, 2, True)}


def test_a_stored_index_removes_known_texts(spark):
    known = spark.createDataFrame([(1, "old text"), (2, "older text")], "doc_id long, text string")
    index = materialize(build_index(distinct_digests(text_digests(known))), "test-index")
    batch = spark.createDataFrame([(9, "old  text"), (8, "new text"), (7, "new text"), (6, None)], "doc_id long, text string")
    assert {r.doc_id for r in new_texts(batch, index).collect()} == {7, 6}


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 20_000])
def test_hash_function_is_minimal_and_perfect(n):
    words = np.random.default_rng(n).integers(0, 1 << 63, (n, 4)).astype(np.uint64)
    words[:, 0] = 7  # digests that share their first bytes
    levels, order = perfect_hash(words)
    assert sorted(order) == list(range(n))
    assert (slots(words[order], levels) == np.arange(n)).all()
