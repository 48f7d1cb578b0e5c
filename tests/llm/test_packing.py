"""Packing: whole round trips, gapless sequences and a sequence count near sequential best fit."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from attrition.llm import packing
from tests.llm.test_tokens import tokenizer_path


def sequential_best_fit(sizes, length):
    gaps, opened = [0] * (length + 1), 0
    for size in sorted(sizes, reverse=True):
        gap = next((f for f in range(size, length + 1) if gaps[f]), None)
        if gap is None:
            opened, gap = opened + 1, length
        else:
            gaps[gap] -= 1
        gaps[gap - size] += 1
    return opened


@pytest.mark.parametrize("sizes", ["even", "equal", "short", "few"])
def test_best_fit_fills_sequences(spark, sizes, monkeypatch):
    monkeypatch.setattr(packing, "RANK_BLOCK", 50)  # so that common sizes take several blocks
    rng = random.Random(1)
    sizes = {"even": lambda: [rng.randint(1, 100) for _ in range(900)], "equal": lambda: [34] * 500,
             "short": lambda: [rng.randint(1, 3) for _ in range(700)], "few": lambda: [100, 1]}[sizes]()
    rows = spark.createDataFrame(list(enumerate(sizes)), "key long, size long")
    placed = packing.best_fit(rows, 100).collect()
    assert sorted(r.key for r in placed) == list(range(len(sizes)))
    sequences = defaultdict(list)
    for r in placed:
        sequences[r.sequence_id].append((r.offset, sizes[r.key]))
    for parts in sequences.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at <= 100
    assert len(sequences) <= 1.02 * sequential_best_fit(sizes, 100) + 1


def test_pieces_keep_every_token(spark):
    path = tokenizer_path()
    texts = [None, "", "one two three", "word " * 40, "one two three", "x" * 300, "é漢 🙂" * 30]
    docs = spark.createDataFrame([(i if i else None, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, piece int, key int")
    rows = packing.pack_documents(docs, path, length=16).collect()
    tokenizer = Tokenizer.from_file(path)
    by_doc = defaultdict(list)
    for r in rows:
        by_doc[r.doc_id or 0].append(r)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        own = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert own[0].length == (len(ids) % 16 or 16) and all(r.length == 16 for r in own[1:])
        assert sum(r.length for r in own) == len(ids)
        for r in own:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4"))
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert packing.pack_documents(docs.where(F.lit(False)), path).count() == 0


def test_last_pieces_share_a_gap(spark):
    sizes = [100] * 999 + [60, 25, 15]
    placed = packing.best_fit(spark.createDataFrame(list(enumerate(sizes)), "key long, size long"), 100)
    assert placed.select("sequence_id").distinct().count() == 1000
