"""Line dedup: alignment laws, and which passages go or stay."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from attrition.llm.line_dedup import common_blocks, patience_blocks, without_repeats


def test_blocks_are_common_ordered_and_find_unique_runs():
    rng = random.Random(2)
    for _ in range(500):
        old = [rng.randrange(30) for _ in range(rng.randrange(25))]
        new = [rng.randrange(30) for _ in range(rng.randrange(25))]
        shared = list(range(100, 100 + rng.randrange(1, 6)))
        a, b = rng.randrange(len(old) + 1), rng.randrange(len(new) + 1)
        old[a:a], new[b:b] = shared, shared
        blocks = patience_blocks(old, new)
        low = (0, 0)
        for i, j, n in blocks:
            assert n > 0 and i >= low[0] and j >= low[1] and old[i:i + n] == new[j:j + n]
            low = (i + n, j + n)
        only_new = [x + 1000 if x < 100 else x for x in new]
        assert patience_blocks(old, only_new) == [(a, b, len(shared))]
    assert patience_blocks([1, 2, 2, 3], [1, 2, 2, 3]) == [(0, 0, 4)]
    assert patience_blocks([], [1]) == []


def shared_lines(olds, new, words, min_words):
    """Lines of ``new`` in a passage of ``min_words`` words that one of ``olds`` has, by trying every passage; blank edges don't count."""
    found = set()
    for old in olds:
        for a in range(len(old)):
            for b in range(len(new)):
                n = 0
                while a + n < len(old) and b + n < len(new) and old[a + n] == new[b + n]:
                    n += 1
                if sum(words[x] for x in new[b:b + n]) >= min_words:
                    found |= {j for j in range(b, b + n) if words[new[j]]}
    return found


def test_blocks_cover_exactly_the_common_passages():
    rng = random.Random(3)
    for _ in range(1500):
        kinds = rng.randrange(1, 12)
        words = {rng.getrandbits(63): rng.choice([0, 1, 2, 5, 12]) for _ in range(kinds)}
        old, new = (rng.choices(list(words), k=rng.randrange(1, 25)) for _ in range(2))
        counts = np.array([words[x] for x in new])
        blocks = common_blocks(np.array(old), np.array(new), counts, 10)
        for start, end in blocks:
            assert counts[start:end].sum() >= 10
            assert any(old[i:i + end - start] == new[start:end] for i in range(len(old)))
        assert {j for a, b in blocks for j in range(a, b) if counts[j]} == shared_lines([old], new, words, 10)


def passage(seed, lines=4):
    """An invented passage of 15 words a line."""
    rng = random.Random(seed)
    return "\n".join(" ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(15)) for _ in range(lines))


def test_later_documents_lose_repeated_passages(spark):
    common = "All rights reserved."
    rows = [
        (1, passage(1) + "\n" + common),
        (2, passage(2) + "\n" + passage(1) + "\n" + common),  # a passage of 1
        (3, passage(1) + "\n" + common),                        # a copy of 1
        (4, passage(3) + "\n" + common),                        # shares a short line only
        (5, passage(4, 2) + "\n\n" + passage(1, 3)),            # 45 words of 1: below the limit
        (6, passage(2) + "\n" + passage(5) + "\n" + passage(3)),  # passages of 2 and of 4
        (7, None), (8, ""), (9, "\n\n"), (10, "\n\n"), (None, passage(1)),
    ]
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in rows], "doc_id long, text string, removed int, id string")
    got = {r.doc_id: r for r in without_repeats(docs.repartition(3)).collect()}
    assert len(got) == len(rows)
    texts = {i: r.text for i, r in got.items()}
    assert texts == dict(rows) | {2: passage(2) + "\n" + common if texts[2].endswith(common) else passage(2), 3: "", 6: passage(5)}
    assert {i for i, r in got.items() if r.removed} == {2, 3, 6}
    assert {c.from_id for c in got[6].removed} == {2, 4}
    assert without_repeats(docs.where(F.lit(False))).count() == 0


def test_passages_in_parts_moved_or_of_repeated_lines(spark):
    whole = passage(6).split("\n")
    long_line, twice = passage(7, 4).replace("\n", " "), passage(8, 2) + "\n" + passage(9, 2)
    rows = [
        (1, "\n".join(whole[:2]) + "\none"), (2, "two\n" + "\n".join(whole[2:])), (3, "three\n" + passage(6)),
        (4, passage(6) + "\nfour"),                                   # 1 and 2 have half of the passage each, 3 has all
        (11, long_line + "\na\n" + long_line), (12, "b\n" + long_line),  # a line that stands twice in the first
        (21, twice + "\n" + twice), (22, twice + "\n" + twice),      # a copy in which every line stands twice
        (31, passage(10) + "\n" + passage(11)), (32, passage(11) + "\nc\n" + passage(10)),  # passages in another order
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r.doc_id: r.text for r in without_repeats(docs.repartition(3)).collect()}
    assert texts == dict(rows) | {4: "four", 12: "b", 22: "", 32: "c"}


def test_cut_lines_are_those_of_passages_in_any_earlier_document(spark):
    rng = random.Random(5)
    words = dict(enumerate([0, 6, 8, 20, 25, 30]))
    lines = {x: " ".join([f"w{x}"] * n) for x, n in words.items()}
    docs = [[rng.randrange(6) for _ in range(rng.randrange(1, 14))] for _ in range(80)]
    table = spark.createDataFrame([(i, "\n".join(lines[x] for x in d)) for i, d in enumerate(docs)], "doc_id long, text string")
    blank, cut_lines = {x for x, n in words.items() if not n}, 0
    for r in without_repeats(table.repartition(3)).collect():
        doc = docs[r.doc_id]
        cut = {j for c in r.removed or [] for j in range(c.first_line, c.end_line) if doc[j] not in blank}
        assert cut == shared_lines(docs[:r.doc_id], doc, words, 50), r.doc_id
        cut_lines += len(cut)
    assert cut_lines
