"""Token counts of a unigram tokenizer, without making the tokens.

Aho-Corasick finds every vocabulary piece in a word, and dynamic programming
over the word's ends carries the best score and the number of pieces on that
path.  Ties and unknown characters follow the unigram model of the
``tokenizers`` library: of equal scores the longer last piece wins, an
unknown character costs the lowest score less 10, and neighbouring unknown
characters are one token.
"""

from __future__ import annotations

from collections import deque
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm.text import slices, span_hashes

#: Stands for the space before a word.
SPACE = "▁"
UNKNOWN_PENALTY = 10.0
#: Counted words that a worker remembers before it starts afresh.
CACHED_WORDS = 1_000_000


def vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model file, without control, byte and unknown pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))]


class PieceCounter:
    """Counts the pieces of the best segmentation of words."""

    def __init__(self, pieces: list[tuple[str, float]]):
        self._matches = ahocorasick.Automaton()
        for piece, score in pieces:
            self._matches.add_word(piece, (len(piece), score))
        self._matches.make_automaton()
        self._longest = max(len(piece) for piece, _ in pieces)
        self._unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self._known: dict[int, int] = {}

    def count(self, word: str) -> int:
        """Pieces of the best segmentation.  Only as many ends as the longest piece has characters are kept."""
        matches = self._matches.iter(word)
        end, match = next(matches, (-1, None))
        # (score, pieces, whether the last one is unknown) of the best path to each of the last ends
        paths = deque([(0.0, 0, False)], self._longest)
        for place in range(len(word)):
            found = []
            while end == place:
                found.append(match)
                end, match = next(matches, (-1, None))
            best, start, single = None, None, False
            for length, score in sorted(found, reverse=True):
                single |= length == 1
                total = score + paths[-length][0]
                if best is None or total > best:
                    best, start = total, paths[-length]
            before = paths[-1]
            is_unknown = not single and (best is None or self._unknown + before[0] > best)
            if is_unknown:
                best, start = self._unknown + before[0], before
            paths.append((best, start[1] + (not (is_unknown and start[2])), is_unknown))
        return paths[-1][1]

    def count_texts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens per text.  Every space starts a word, and so does the text."""
        filled = offsets[:-1][np.diff(offsets) > 0]
        starts = np.union1d(np.flatnonzero(data == 0x20), filled)
        if not len(starts):
            return np.zeros(len(offsets) - 1, np.int64)
        ends = np.append(starts[1:], len(data))
        starts = starts + (data[starts] == 0x20)
        hashes, where, word = np.unique(span_hashes(data, np.minimum(starts, len(data) - 1), ends) if len(data) else starts,
                                        return_index=True, return_inverse=True)
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        counts = np.zeros(len(hashes), np.int64)
        for i, key in enumerate(hashes.tolist()):
            n = self._known.get(key)
            if n is None:
                text = data[starts[where[i]]:ends[where[i]]].tobytes().decode("utf-8")
                n = self._known[key] = self.count(SPACE + text)
            counts[i] = n
        owner = np.searchsorted(offsets, ends - 1, "right") - 1
        return np.bincount(owner, counts[word], minlength=len(offsets) - 1).astype(np.int64)


@lru_cache(2)
def piece_counter(path: str) -> PieceCounter:
    """The counter of a model file, one per Python worker."""
    return PieceCounter(vocabulary(path))


def count_tokens(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens) per row of ``docs``; null and empty texts have 0.

    ``model`` is a sentencepiece model file, whose pieces and scores serve as
    the unigram vocabulary.  Other columns are not read.
    """
    def count(batches):
        counter = piece_counter(model)
        for batch in batches:
            for first, last, data, offsets in slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], pa.array(counter.count_texts(data, offsets))],
                                                 ["id", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, f"id {kind}, n_tokens long").withColumnRenamed("id", id_col)
