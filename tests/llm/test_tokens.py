"""Vectorised BPE ids against the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from attrition.llm.text import slices, span_hashes
from attrition.llm.tokens import byte_bpe

# Invented text with contractions, odd white space, several scripts and marks.
PARTS = ["don't", "it's", "'s", "'t", "'re", "'", "''s", " 'll", "we've'd", "I'M", "hello", " world", "  ", "\n", "\n\n ", " \t",
         "123", "a1b2", "½", "é", "ünï", "漢字", "Привет", "🙂", " ", " ", "!", "...", "<|endoftext|>", "é", "\r\n", "_x", "'lll", "'v"]


def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.mark.parametrize("plain", [False, True])
def test_ids_equal_the_tokenizers_library(plain):
    path = tokenizer_path()
    reference = Tokenizer.from_file(path)
    reference.encode_special_tokens = plain
    rng = random.Random(3)
    texts = ["", "x", " ", None, "<|endoftext|>", "<|endoftext|>" * 3, "<|endof", "text|>", " <|endoftext|> <|endoftext|>x"] + ["".join(rng.choice(PARTS) for _ in range(rng.randint(1, 30))) for _ in range(3000)]
    expected = [e.ids for e in reference.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    got = []
    for _, _, data, offsets in slices(pa.array(texts)):
        ids, ends = (byte_bpe(path).encode_plain if plain else byte_bpe(path).encode)(data, offsets)
        got += [x.tolist() for x in np.split(ids, ends[1:-1])]
    assert got == expected


def test_long_patterned_words_hash_apart():
    """Thue-Morse words and their complements have equal polynomial hashes modulo 2**64, whatever the base."""
    word = "a"
    while len(word) < 4096:
        word += word.translate(str.maketrans("ab", "ba"))
    other = word.translate(str.maketrans("ab", "ba"))
    data = np.frombuffer((word + other + word.upper()).encode(), np.uint8)
    starts = np.array([0, 4096, 8192])
    one, two, upper = span_hashes(data, starts, starts + 4096).tolist()
    assert len({one, two, upper}) == 3
    one, two, upper = span_hashes(data, starts, starts + 4096, lower=True).tolist()
    assert one == upper != two
