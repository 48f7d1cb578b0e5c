"""Removal of passages that repeat across documents, by pairwise line alignment.

A passage is long enough to go if it holds a run of lines that just reaches
``min_words`` words.  The first holders of such runs are the documents that a
later one is aligned with, so a group of copies costs one pair per copy, not
one per two copies, and no passage lacks its pair.  Each pair is aligned with
patience diff, then by the runs that are left, and common blocks of at least
``min_words`` words are deleted from the later document.  The first holder of
a line never loses it.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm.text import WORD_SEPARATORS, lists, runs, slices, span_hashes, value_hashes
from attrition.session import materialize

#: Shorter common blocks stay: headings, licence lines and phrases repeat in clean documents.
MIN_WORDS = 50


def line_tables(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(id, hashes, words, runs): per text of (id, text), the hash and the number of words of every line, and the hashes of its least runs."""
    def tables(batches):
        for batch in batches:
            for first, last, data, offsets in slices(batch.column(1)):
                # Every line ends at a line feed or at the end of its text; a text has one line at least.
                feeds = np.flatnonzero(data == 0x0A)
                owner = np.concatenate([np.searchsorted(offsets, feeds, "right") - 1, np.arange(last - first)])
                ends = np.concatenate([feeds, offsets[1:]])
                order = np.lexsort((ends, owner))
                owner, ends = owner[order], ends[order]
                starts = np.append(0, ends[:-1] + 1)
                fresh = np.append(True, owner[1:] != owner[:-1])
                starts[fresh] = offsets[:-1]
                begins, _, _ = runs(~WORD_SEPARATORS[data], offsets)
                words = np.searchsorted(begins, ends) - np.searchsorted(begins, starts)
                rows = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=last - first))])
                hashes = span_hashes(data, starts, ends)
                begin, end = least_runs(words, rows, min_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], lists(hashes, rows), lists(words.astype(np.int64), rows),
                     lists(value_hashes(hashes, begin, end), np.searchsorted(begin, rows))],
                    ["id", "hashes", "words", "runs"])

    return docs.select("id", "text").mapInArrow(tables, "id long, hashes array<long>, words array<long>, runs array<long>")


def least_runs(words: np.ndarray, rows: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of lines that reach ``min_words`` words, but not without their last or not without their first line: (starts, ends).

    ``rows`` are the offsets of the texts in ``words``; a run stays within one.
    The runs inside a longer one cover it, but for blank lines at its edges.
    """
    sums = np.concatenate([[0], np.cumsum(words)])
    filled = np.flatnonzero(words)
    text = np.searchsorted(rows, filled, "right") - 1
    ends = np.searchsorted(sums, sums[filled] + min_words)
    starts = np.searchsorted(sums, sums[filled + 1] - min_words, "right") - 1
    down, up = ends <= rows[text + 1], starts >= rows[text]
    found = np.unique(np.concatenate([filled[down] * len(sums) + ends[down], starts[up] * len(sums) + filled[up] + 1]))
    return found // len(sums), found % len(sums)


def patience_blocks(old: list[int], new: list[int]) -> list[tuple[int, int, int]]:
    """Common blocks (start in old, start in new, length) of two line lists.

    Lines that are unique on both sides and lie in the same order on both (the
    longest such chain) anchor the alignment; blocks grow from the anchors
    over equal neighbours.
    """
    place: dict[int, int] = {}
    for i, line in enumerate(old):
        place[line] = -1 if line in place else i
    counts: dict[int, int] = {}
    for line in new:
        counts[line] = counts.get(line, 0) + 1
    pairs = [(place[line], j) for j, line in enumerate(new) if counts[line] == 1 and place.get(line, -1) >= 0]
    tails: list[int] = []
    ends: list[int] = []
    before = [-1] * len(pairs)
    for k, (i, _) in enumerate(pairs):
        at = bisect_left(tails, i)
        before[k] = ends[at - 1] if at else -1
        tails[at:at + 1], ends[at:at + 1] = [i], [k]
    chain, k = [], ends[-1] if ends else -1
    while k >= 0:
        chain.append(pairs[k])
        k = before[k]
    chain.reverse()
    blocks: list[tuple[int, int, int]] = []
    low_i = low_j = 0
    for k, (i, j) in enumerate(chain):
        if j < low_j:
            continue
        a = 0
        while i - a > low_i and j - a > low_j and old[i - a - 1] == new[j - a - 1]:
            a += 1
        high_i, high_j = next(((x, y) for x, y in chain[k + 1:k + 2]), (len(old), len(new)))
        b = 1
        while i + b < len(old) and j + b < len(new) and old[i + b] == new[j + b] and (i + b <= high_i or j + b <= high_j):
            b += 1
        low_i, low_j = i + b, j + b
        if blocks and blocks[-1][0] + blocks[-1][2] == i - a and blocks[-1][1] + blocks[-1][2] == j - a:
            blocks[-1] = (*blocks[-1][:2], blocks[-1][2] + a + b)
        else:
            blocks.append((i - a, j - a, a + b))
    return blocks


def common_blocks(old: np.ndarray, new: np.ndarray, words: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """Blocks of ``new``, [start, end), that cover every passage of at least ``min_words`` words that ``old`` has too, in any order.

    ``words`` counts the words of the lines of ``new``.  Patience diff finds
    most blocks.  Passages that it leaves, being moved or made of lines that
    repeat, are found by their least runs and grow over equal neighbours.
    """
    blocks = [(start, start + size) for _, start, size in patience_blocks(old.tolist(), new.tolist())
              if words[start:start + size].sum() >= min_words]
    covered = np.zeros(len(new), bool)
    for start, end in blocks:
        covered[start:end] = True
    starts, ends = least_runs(words, np.array([0, len(new)]), min_words)
    open_lines = np.concatenate([[0], np.cumsum(~covered)])
    left = open_lines[ends] > open_lines[starts]
    starts, ends = starts[left], ends[left]
    if not len(starts):
        return blocks
    # Lines that only the earlier document has end every run that could be common.
    lines, first = np.unique(new, return_index=True)
    at = np.minimum(np.searchsorted(lines, old), len(lines) - 1)
    old_starts, old_ends = least_runs(np.where(lines[at] == old, words[first[at]], min_words), np.array([0, len(old)]), min_words)
    places = dict(zip(value_hashes(old.view(np.uint64), old_starts, old_ends).tolist()[::-1], old_starts.tolist()[::-1]))
    for key, start, end in zip(value_hashes(new.view(np.uint64), starts, ends).tolist(), starts.tolist(), ends.tolist()):
        if key not in places or covered[start:end].all():
            continue
        shift = places[key] - start
        while start > 0 and start + shift > 0 and not covered[start - 1] and new[start - 1] == old[start + shift - 1]:
            start -= 1
        while end < len(new) and end + shift < len(old) and not covered[end] and new[end] == old[end + shift]:
            end += 1
        covered[start:end] = True
        blocks.append((start, end))
    return blocks


def repeated_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """(id, first_line, end_line, from_id): blocks of lines that an earlier document already has.

    Earlier means a smaller id.  Rows with a null id take no part; rows that
    repeat an id count as one document.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    tables = materialize(line_tables(texts, min_words), "line-tables")
    found = tables.select("id", F.explode("runs").alias("run"))
    holders = found.groupBy("run").agg(F.min("id").alias("from_id"), F.max("id").alias("last")).where("from_id < last").drop("last")
    pairs = materialize(found.join(holders, "run").where("from_id < id").select("id", "from_id").distinct(), "line-pairs")

    def align(batches):
        for batch in batches:
            out: list[tuple] = []
            for i, source, *arrays in zip(*(c if k > 1 else c.to_pylist() for k, c in enumerate(batch.columns))):
                new, words, old = (a.values.to_numpy() for a in arrays)
                out += [(i, start, end, source) for start, end in common_blocks(old, new, words, min_words)]
            columns = zip(*out) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns],
                                             ["id", "first_line", "end_line", "from_id"])

    one = tables.select("id", "hashes", "words").dropDuplicates(["id"])
    return (pairs.join(one, "id").join(one.select(F.col("id").alias("from_id"), F.col("hashes").alias("old")), "from_id")
            .select("id", "from_id", "hashes", "words", "old")
            .mapInArrow(align, "id long, first_line long, end_line long, from_id long"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the repeated blocks cut from the texts, and ``removed``: the blocks as (first_line, end_line, from_id).

    Every row stays; a text that repeats in full becomes empty.  ``removed``
    is null where nothing was cut, and takes the place of a column of that name.
    """
    cuts = (repeated_blocks(docs, id_col, text_col, min_words).groupBy(F.col("id").alias("__id"))
            .agg(F.array_sort(F.collect_set(F.struct("first_line", "end_line", "from_id"))).alias("__cuts")))
    lines = F.split(F.col(text_col), "\n")
    kept = F.filter(lines, lambda _, i: ~F.exists(F.col("__cuts"), lambda c: (c["first_line"] <= i) & (i < c["end_line"])))
    text = F.when(F.col("__cuts").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns if c != "removed"]
    return docs.join(cuts, F.col(id_col) == F.col("__id"), "left").select(*columns, F.col("__cuts").alias("removed"))
