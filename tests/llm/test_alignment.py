"""Token groups and links against the tokenizer libraries and plain loops."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from attrition.llm.alignment import aligned_slice, aligned_tokens

# Invented text with odd white space, several scripts, special tokens' strings and runs of one letter.
PARTS = ["hello", " world", " the", " token", "isation", "  ", "\n", "\n\n ", " \t", "123", " 3.14", "é", "ünï", "漢字", "Привет", "🙂", " ", "!",
         "<|endoftext|>", "<s>", "<0x41>", "<unk>", "▁", "　", "aaaaaaaaaaa", "\x00", "ÿ"]


def paths():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def byte_alphabet():
    """Character to byte of byte-level vocabularies: printable bytes stand for themselves, the rest follow from 256."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def plain(rows):
    """The same result token by token."""
    byte_path, piece_path = paths()
    a_model, b_model = Tokenizer.from_file(byte_path), SentencePieceProcessor(model_file=piece_path)
    a_model.encode_special_tokens = True
    alphabet, out, links = byte_alphabet(), [], []
    for key, text in rows:
        a = b = []
        if text:
            a = [(i, bytes(alphabet[c] for c in a_model.id_to_token(i))) for i in a_model.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode())
                 for i in b_model.encode(text)]
            if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
                a = b = []
        groups, at_a, at_b, own_a, own_b = [], 0, 0, [], []
        a, b = list(a), list(b)
        while a or b:
            if at_a <= at_b:
                i, t = a.pop(0)
                own_a, at_a = own_a + [i], at_a + len(t)
            else:
                i, t = b.pop(0)
                own_b, at_b = own_b + [i], at_b + len(t)
            if at_a == at_b:
                groups.append((own_a, own_b))
                own_a, own_b = [], []
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        links.append(Counter((i, j) for x, y in groups for i in x for j in y))
        out.append([key, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups),
                    hashlib.sha256(written.encode()).hexdigest() if written else ""])
    count = Counter(pair for own in links for pair in own)
    best = {}
    for (i, _), n in count.items():
        best[i] = max(best.get(i, 0), n)
    return sorted(((*row[:4], own.total(), sum(n for (i, j), n in own.items() if count[i, j] == best[i]),
                    sum(n * count[pair] for pair, n in own.items()), row[4]) for row, own in zip(out, links)), key=repr)


def test_links_equal_plain_loops(spark):
    rng = random.Random(6)
    texts = [None, "", " ", "  ", "a", "a ", "\n", "x" * 3000, " b" * 2000, "ab " * 1000]
    texts += ["".join(rng.choice(PARTS) for _ in range(rng.randint(1, 40))) for _ in range(400)] + ["one of many copies"] * 150
    rng.shuffle(texts)
    rows = [*enumerate(texts), (None, "hello world"), (3, "hello world")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert sorted((tuple(r) for r in aligned_tokens(docs, *paths()).collect()), key=repr) == plain(rows)


def test_empty_table_and_clashing_columns(spark):
    schema = "doc_id long, text string, id string, slice int, pairs int, counts string"
    assert aligned_tokens(spark.createDataFrame([], schema), *paths()).count() == 0
    got = aligned_tokens(spark.createDataFrame([(7, "hi", None, 1, 2, "x")], schema), *paths()).first()
    assert (got.doc_id, got.n_links >= 1, got.n_best) == (7, True, got.n_links)


def test_workers_keep_nothing_of_the_texts():
    # Invented words, all different.
    def align(first):
        data = "".join(f" w{i:x}q" for i in range(first, first + 20_000)).encode()
        aligned_slice(np.frombuffer(data, np.uint8), np.array([0, len(data)]), *paths())

    align(0)
    tracemalloc.start()
    try:
        for first in range(20_000, 100_000, 20_000):
            align(first)
        assert tracemalloc.get_traced_memory()[0] < 1 << 20
    finally:
        tracemalloc.stop()
