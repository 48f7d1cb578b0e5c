"""Byte-level BPE token ids of whole texts, computed word by word in Arrow batches.

A tokenizer file of the ``tokenizers`` library names the vocabulary.  Texts
are split as its byte-level pre-tokenizer splits them, but for a whole slice
of texts at once, and each distinct word of a slice is encoded once.
"""

from __future__ import annotations

import json
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import regex
import tiktoken

from attrition.llm.text import span_hashes

#: How byte-level BPE vocabularies split a text into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

LETTER, NUMBER, SPACE, OTHER = range(4)


@lru_cache(1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    table = np.full(0x110000, OTHER, np.uint8)
    every = "".join(chr(i) if not 0xD800 <= i < 0xE000 else "!" for i in range(0x110000))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for found in regex.finditer(pattern, every):
            table[found.start():found.end()] = kind
    return table


def _word_starts(points: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where words start, as ``SPLIT_PATTERN`` splits each text; ``texts`` has the first position of each."""
    n = len(points)
    kind = _classes()[points]
    first = np.zeros(n + 1, bool)
    first[texts] = True
    start = first.copy()
    start[1:n] |= kind[1:] != kind[:-1]
    # The last of the white space before something else stands alone, or goes with it if it is a space.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~first[1:n])
    start[last] = True
    spaced = last[points[last] == 0x20] + 1
    start[spaced] = False
    # An apostrophe that starts a word takes a contraction's letters along.
    quote = np.flatnonzero((points == 0x27) & start[:n])
    padded = np.concatenate([points, np.zeros(2, points.dtype)])
    inside = np.concatenate([~first[:n], np.zeros(2, bool)])
    for letters in CONTRACTIONS:
        here = np.ones(len(quote), bool)
        for i, letter in enumerate(letters, 1):
            here &= (padded[quote + i] == ord(letter)) & inside[quote + i]
        start[quote[here] + 1] = False
        start[quote[here] + 1 + len(letters)] = True
        quote = quote[~here]
    return np.flatnonzero(start[:n])


def joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> str:
    """The words at these places, each followed by a zero byte."""
    sizes = ends - starts + 1
    stops = np.cumsum(sizes)
    joined = np.append(data, np.uint8(0))[np.repeat(starts - (stops - sizes), sizes) + np.arange(stops[-1])]
    joined[stops - 1] = 0
    return joined.tobytes().decode("utf-8")


class ByteBpe:
    """Encodes slices of texts with the vocabulary of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        # Strings that the vocabulary cuts out of a text before it splits words.
        self._added = {t["content"].encode(): t["id"] for t in content["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in content["added_tokens"]):
            raise ValueError("added tokens that take white space along or need word bounds aren't supported")
        # Byte-level vocabularies write the unprintable bytes as characters from 256 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        other = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
        ranks = {bytes(byte[c] for c in piece): i for piece, i in model["vocab"].items() if all(c in byte for c in piece)}
        pairs = [p.split(" ") if isinstance(p, str) else p for p in model["merges"]]
        merged = [model["vocab"][a + b] for a, b in pairs]
        if merged != sorted(merged):
            raise ValueError("the ids of this vocabulary don't follow the order of its merges")
        ranks = {piece: i for piece, i in ranks.items() if len(piece) == 1 or i >= merged[0]}
        ranks = {piece: i for piece, i in ranks.items() if piece not in self._added}
        self.token_bytes = {i: piece for piece, i in ranks.items()}
        self._ranks, self._zero = ranks, ranks[b"\0"]
        # Cuts joined words apart again, so that one call encodes them all.
        self._encoder = tiktoken.Encoding("joined words", pat_str=r"[^\x00]+|\x00", mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def _word_encoder(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=self._ranks, special_tokens={})

    def _encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, where each word's ids begin, their number) of the words at these places."""
        if data.all():
            ids = self._encoder.encode_to_numpy(joined_words(data, starts, ends))
            stops = np.flatnonzero(ids == self._zero)
            begins = np.concatenate([[0], stops[:-1] + 1])
            return ids, begins, stops - begins
        # Zero bytes in the texts can't be told from those between words.
        found = [self._word_encoder.encode_ordinary(data[a:b].tobytes().decode("utf-8")) for a, b in zip(starts, ends)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32), np.cumsum(sizes) - sizes, sizes

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, end offsets per text from 0).  An added token in a text, such as an end-of-text mark, gets its own id."""
        raw, found = data.tobytes(), []
        for content, i in self._added.items():
            at = raw.find(content)
            while at >= 0:
                # No match runs from one text into the next.
                if np.searchsorted(offsets, at, "right") == np.searchsorted(offsets, at + len(content), "left"):
                    found.append((at, at + len(content), i))
                    at += len(content) - 1
                at = raw.find(content, at + 1)
        if not found:
            return self.encode_plain(data, offsets)
        # What lies between added tokens is split and encoded as a text of its own.
        found.sort()
        cuts = np.union1d(offsets, [x for start, end, _ in found for x in (start, end)])
        ids, ends = self.encode_plain(data, cuts)
        parts, counts, done = [], np.diff(ends), 0
        for start, _, i in found:
            k = int(np.searchsorted(cuts, start))
            parts += [ids[done:ends[k]], np.array([i], np.uint32)]
            counts[k], done = 1, ends[k + 1]
        return np.concatenate([*parts, ids[done:]]), np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(cuts, offsets)]

    def encode_plain(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, but added tokens in a text are ordinary text."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        starts = at[_word_starts(points, np.searchsorted(at, offsets))]
        ends = np.append(starts[1:], len(data))
        hashes, where, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        ids, begins, sizes = self._encode_words(data, starts[where], ends[where])
        begins, each = begins[word], sizes[word]
        out_ends = np.cumsum(each)
        source = np.repeat(begins - (out_ends - each), each) + np.arange(out_ends[-1])
        per_text = np.concatenate([[0], out_ends])[np.searchsorted(starts, offsets)]
        return ids[source], per_text


@lru_cache(2)
def byte_bpe(path: str) -> ByteBpe:
    """The encoder of a tokenizer file, one per Python worker."""
    return ByteBpe(path)
