"""Language identification of texts that may mix languages.

Learning counts letter 3-grams per language.  For each text, expectation
maximisation estimates which share of its 3-grams every language explains.
Sets of languages are tried from the largest share down, and one more
language must raise the likelihood by more than a penalty that grows with the
text's length.  The prediction is the language with the largest share.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.llm.text import slices

#: 3-grams are counted in this many hashed bins.
BINS = 1 << 16
#: Log-likelihood that one more language costs, per natural logarithm of the number of 3-grams.
PENALTY = 6.0
#: Expectation maximisation ends when no share of a text changes by more than this.
SETTLED = 0.002
UNDETERMINED = "und"
#: At most about this many (3-gram, language) likelihoods are held at once, unless one text has more.
CELLS = 1 << 18
#: 3-grams of a long text are counted in blocks of this many bytes.
BLOCK = 1 << 20

# A-Z count as a-z, other ASCII characters as a space; bytes of other letters stay as they are.
_FOLDED = np.full(256, 0x20, np.uint8)
_FOLDED[0x80:] = np.arange(0x80, 0x100)
_FOLDED[ord("a"):ord("z") + 1] = _FOLDED[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def letter_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed 3-grams of each text that hold a letter: (bins, end offsets per text from 0)."""
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    byte = _FOLDED[data].astype(np.uint32)
    gram = byte[:-2] << 16 | byte[1:-1] << 8 | byte[2:]
    keep = gram != 0x202020
    for back in (1, 2):  # grams that run over the end of a text
        over = offsets[1:-1] - back
        keep[over[(over >= 0) & (over < len(gram))]] = False
    bins = (gram * np.uint32(2654435761)) >> np.uint32(16)
    counts = np.concatenate([[0], np.cumsum(keep)])
    return bins[keep].astype(np.int64), counts[np.minimum(offsets, len(gram))]


def gram_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct 3-gram bins of each text: (bins, how often each occurs, end offsets per text from 0).

    A text has at most ``BINS`` of them, however long it is.
    """
    if len(offsets) == 2:
        totals = np.zeros(BINS, np.int64)
        for first in range(0, len(data), BLOCK):
            block = data[first:first + BLOCK + 2]
            totals += np.bincount(letter_grams(block, np.array([0, len(block)]))[0], minlength=BINS)
        bins = np.flatnonzero(totals)
        return bins, totals[bins], np.array([0, len(bins)])
    bins, ends = letter_grams(data, offsets)
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(ends))
    keys, counts = np.unique(texts * BINS + bins, return_counts=True)
    return keys % BINS, counts, np.searchsorted(keys, np.arange(len(offsets)) * BINS)


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood of every 3-gram bin in every language."""

    languages: list[str]
    log_likelihood: np.ndarray  # bins x languages

    def shares(self, bins: np.ndarray, counts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Share of each language per text (texts x languages) from ``gram_counts``; zeros for a text without 3-grams."""
        out = np.zeros((len(ends) - 1, len(self.languages)))
        first = 0
        while first < len(out):
            room = ends[first] + CELLS // len(self.languages)
            last = min(len(out), max(first + 1, int(np.searchsorted(ends, room, "right")) - 1))
            sizes = np.diff(ends[first:last + 1])
            rows = first + np.flatnonzero(sizes)
            if len(rows):
                group = slice(ends[first], ends[last])
                out[rows] = self._mixtures(bins[group], counts[group], sizes[sizes > 0])
            first = last
        return out

    def _mixtures(self, bins: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        starts = np.cumsum(sizes) - sizes
        logs = self.log_likelihood[bins].astype(np.float64)
        top = logs.max(axis=1)
        alone = np.add.reduceat((logs - top[:, None]) * counts[:, None], starts, axis=0)
        likelihood = np.exp(logs - top[:, None])
        grams = np.add.reduceat(counts, starts)
        full, _ = _maximise(likelihood, counts, sizes, np.full(alone.shape, 1 / alone.shape[1]))
        # The best single language leads; the others follow by their share in the full mixture.
        order = full + (alone == alone.max(axis=1, keepdims=True))
        rank = np.argsort(np.argsort(-order, axis=1, kind="stable"), axis=1)
        best = (rank == 0).astype(float)
        score = alone.max(axis=1)
        open_texts = np.arange(len(sizes))
        for size in range(2, len(self.languages) + 1):
            mine = np.zeros(len(sizes), bool)
            mine[open_texts] = True
            rows = np.repeat(mine, sizes)
            start = (rank[open_texts] < size) * (full[open_texts] + 0.01)
            found, gained = _maximise(likelihood[rows], counts[rows], sizes[open_texts], start / start.sum(axis=1, keepdims=True))
            better = gained - score[open_texts] > PENALTY * np.log(grams[open_texts] + 1)
            open_texts, found, gained = open_texts[better], found[better], gained[better]
            if not len(open_texts):
                break
            best[open_texts], score[open_texts] = found, gained
        return best


def _maximise(likelihood: np.ndarray, counts: np.ndarray, sizes: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation of each text's shares until they settle: (shares, log-likelihood of the last step's start)."""
    shares, scores = shares.copy(), np.zeros(len(sizes))
    moving = np.arange(len(sizes))
    while len(moving):
        starts = np.cumsum(sizes) - sizes
        now = shares[moving]
        whole = np.maximum(np.einsum("ij,ij->i", likelihood, np.repeat(now, sizes, axis=0)), 1e-30)
        pull = np.add.reduceat(likelihood * (counts / whole)[:, None], starts, axis=0)
        shares[moving] = now * pull / np.add.reduceat(counts, starts)[:, None]
        scores[moving] = np.add.reduceat(counts * np.log(whole), starts)
        still = np.abs(shares[moving] - now).max(axis=1) > SETTLED
        if not still.all():
            rows = np.repeat(still, sizes)
            likelihood, counts, sizes, moving = likelihood[rows], counts[rows], sizes[still], moving[still]
    return shares, scores


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from all rows with a language and a text.

    Counts are summed by Spark; the model that reaches the driver has at most
    ``BINS`` counts per language, however many texts there are.
    """
    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for first, last, data, offsets in slices(batch.column(0)):
                bins, counts, ends = gram_counts(data, offsets)
                for lang in set(langs[first:last]):
                    own = np.repeat(langs[first:last] == lang, np.diff(ends))
                    totals.setdefault(lang, np.zeros(BINS, np.int64))
                    totals[lang] += np.bincount(bins[own], counts[own], minlength=BINS).astype(np.int64)
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(counts[used])],
                                             ["lang", "bin", "n"])

    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null and text is not null")
    table = rows.mapInArrow(count, "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(table.column("lang").to_pylist()))
    counts = np.full((BINS, len(names)), 0.1)
    place = {name: i for i, name in enumerate(names)}
    counts[table.column("bin").to_numpy(), [place[x] for x in table.column("lang").to_pylist()]] += table.column("n").to_numpy()
    return LanguageModel(names, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                       with_row: bool = False) -> DataFrame:
    """One row per row of ``docs``: id, lang_pred, score, languages and, if asked for, the whole row as the struct ``row``.

    ``languages`` lists the languages found with their shares, largest first;
    lang_pred is the first and score its share.  A null text or one without a
    letter is ``und`` with score 0.  A text with letters but no 3-gram takes
    the language that comes first, with score 0, and null if none was learned.
    """
    def identify(batches):
        for batch in batches:
            letters = batch.column(1).to_numpy(zero_copy_only=False)
            for first, last, data, offsets in slices(pc.struct_field(batch.column(2), text_col)):
                preds, scores, names, shares, ends = [], [], [], [], [0]
                found = model.shares(*gram_counts(data, offsets)) if model.languages else np.zeros((last - first, 0))
                for row, has_letter in zip(found, letters[first:last]):
                    order = [i for i in np.argsort(-row, kind="stable") if row[i] > 0] if has_letter else []
                    names += [model.languages[i] for i in order]
                    shares += [min(1.0, float(row[i])) for i in order]
                    ends.append(len(names))
                    scores.append(min(1.0, float(row[order[0]])) if order else 0.0)
                    preds.append(UNDETERMINED if not has_letter else model.languages[order[0] if order else 0] if model.languages else None)
                mix = pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(shares, pa.float64())], ["lang", "share"])
                columns = {"id": batch.column(0)[first:last], "lang_pred": pa.array(preds, pa.string()), "score": pa.array(scores, pa.float64()),
                           "languages": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), mix)}
                yield pa.RecordBatch.from_pydict(columns | ({"row": batch.column(2)[first:last]} if with_row else {}))

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("letters"),
                       F.struct("*" if with_row else text_col).alias("row"))
    mixture = T.ArrayType(T.StructType().add("lang", "string").add("share", "double"))
    schema = (T.StructType().add("id", docs.schema[id_col].dataType).add("lang_pred", "string").add("score", "double")
              .add("languages", mixture))
    if with_row:
        schema = schema.add("row", rows.schema["row"].dataType)
    return rows.mapInArrow(identify, schema).withColumnRenamed("id", id_col)
