"""Links between the tokens that two tokenizers give the same text, by products of sparse incidence matrices.

Both tokenizers cut the same bytes.  A matrix with one row per token and one
column per stretch of bytes that neither cuts says what a token covers; the product of one
tokenizer's matrix with the other's transpose links tokens that overlap.  Where
the links change on both sides at once, tokens of both end, and a group of
tokens ends there too.  Matrices with one row per group and one column per
token id then give, by another product, how often ids meet within groups.

Matrices are kept in compressed rows (row offsets, columns, values) and
multiplied row by row for a whole slice of texts at once.  How many documents
hold a pair of ids is counted over the corpus: slices of texts pass on each
pair once, and get the counts of their own pairs back.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from attrition.llm.text import lists, runs, slices, span_hashes
from attrition.llm.tokens import byte_bpe, joined_words
from attrition.session import materialize

#: Token ids take this many bits in a pair.
ID_BITS = 20
#: Texts are aligned in slices of about this many bytes.
ALIGNED_BYTES = 1 << 19


class PieceBpe:
    """Encodes slices of texts with a sentencepiece BPE model, each distinct word of a slice once."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("pieces of this vocabulary go on after a space, so words can't be encoded one by one")
        self.token_bytes = [bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self._lone = [pieces.index("▁")]

    def encode_spaced(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, end offsets per text from 0) of texts that start with the space that the model adds."""
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        # A word starts where spaces start; pieces never reach across.
        starts, _, _ = runs(data == 0x20, offsets)
        ends = np.append(starts[1:], len(data))
        _, where, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        first, last = starts[where] + 1, ends[where]
        if data.all():
            texts = joined_words(data, first, last).split("\0")[:-1]
        else:
            texts = [data[a:b].tobytes().decode("utf-8") for a, b in zip(first, last)]
        # The model adds the first space of each word itself, but not to an empty text.
        found = [ids if text else self._lone for text, ids in zip(texts, self._model.encode(texts, num_threads=1))]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.int64, sizes.sum())
        begins, each = (np.cumsum(sizes) - sizes)[word], sizes[word]
        out_ends = np.cumsum(each)
        source = np.repeat(begins - (out_ends - each), each) + np.arange(out_ends[-1])
        return ids[source], np.concatenate([[0], out_ends])[np.searchsorted(starts, offsets)]


@lru_cache(2)
def piece_bpe(path: str) -> PieceBpe:
    """The encoder of a model file, one per Python worker."""
    return PieceBpe(path)


@lru_cache(4)
def _lengths_and_bytes(kind: str, path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token id: number of bytes, and where they start in the bytes of all tokens."""
    if kind == "bytes":
        known = byte_bpe(path).token_bytes
        tokens = [known.get(i, b"") for i in range(max(known) + 1)]
    else:
        tokens = piece_bpe(path).token_bytes
    sizes = np.array([len(t) for t in tokens])
    return sizes, np.concatenate([[0], np.cumsum(sizes)[:-1]]), np.frombuffer(b"".join(tokens), np.uint8)


def product(rows: np.ndarray, columns: np.ndarray, values: np.ndarray,
            other_rows: np.ndarray, other_columns: np.ndarray, other_values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The terms (row, column, value) of the product of two matrices in compressed rows, row by row.

    Each entry of a row takes along the row of the other matrix that its
    column names.  Terms of one place follow the order of the columns between and aren't added up.
    """
    sizes = np.diff(other_rows)[columns]
    ends = np.cumsum(sizes)
    source = np.repeat(other_rows[columns] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    return np.repeat(row, sizes), other_columns[source], np.repeat(values, sizes) * other_values[source]


def _summed(major: np.ndarray, minor: np.ndarray, values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries of a matrix in order, those of one place added up."""
    key = (major << bits) | minor
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
    sums = np.add.reduceat(values[order], first) if len(first) else values[:0]
    return key[first] >> bits, key[first] & ((1 << bits) - 1), sums


def overlap_links(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(A token, B token) of every overlap, in text order, of two cuts of the same bytes into tokens of these sizes."""
    starts = np.zeros((2, int(a_sizes.sum())), bool)
    for own, sizes in zip(starts, (a_sizes, b_sizes)):
        own[np.cumsum(sizes) - sizes] = True
    # No token ends inside a stretch, so each lies in one token of A and in one of B.
    starts = starts[:, starts.any(axis=0)]
    n = starts.shape[1]
    one = np.ones(n, np.int8)
    a, b, _ = product(np.append(np.flatnonzero(starts[0]), n), np.arange(n), one, np.arange(n + 1), np.cumsum(starts[1]) - 1, one)
    return a, b


def token_groups(a: np.ndarray, b: np.ndarray, n_a: int, n_b: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The group of every A and B token, numbered in text order, and how many there are: groups end where both tokens of a link change."""
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) & (b[1:] != b[:-1])
    group = np.cumsum(new) - 1
    of_a, of_b = np.zeros(n_a, np.int64), np.zeros(n_b, np.int64)
    of_a[a], of_b[b] = group, group
    return of_a, of_b, int(new.sum())


def group_links(of_a: np.ndarray, a_ids: np.ndarray, of_b: np.ndarray, b_ids: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, id pair, times) of the ids that meet in groups; times counts pairs of occurrences.

    An id counts once per group with its number of occurrences, so a long
    group of few different tokens stays small.
    """
    of_a, a_ids, a_times = _summed(of_a, a_ids.astype(np.int64), np.ones(len(a_ids), np.int64), ID_BITS)
    of_b, b_ids, b_times = _summed(of_b, b_ids.astype(np.int64), np.ones(len(b_ids), np.int64), ID_BITS)
    b_rows = np.concatenate([[0], np.cumsum(np.bincount(of_b, minlength=groups))])
    # Each entry of A is a row of its own, so that the pair keeps its A id.
    entry, b, times = product(np.arange(len(of_a) + 1), of_a, a_times, b_rows, b_ids, b_times)
    return of_a[entry], (a_ids[entry] << ID_BITS) | b, times


@lru_cache(1)
def _digits() -> tuple[np.ndarray, np.ndarray]:
    """Decimal digits of every id that fits, and their number."""
    numbers = np.arange(1 << 17)
    text = np.char.mod("%d", numbers).astype("S6")
    return text.view(np.uint8).reshape(len(numbers), 6), np.char.str_len(text)


def _written(of_a: np.ndarray, a_ids: np.ndarray, of_b: np.ndarray, b_ids: np.ndarray, text_groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every text's groups as ``a1,a2|b1;a3|b2``: (bytes, offsets per text)."""
    ids = np.concatenate([a_ids, b_ids]).astype(np.int64)
    place = np.concatenate([2 * of_a, 2 * of_b + 1])
    order = np.argsort(place, kind="stable")
    ids, place = ids[order], place[order]
    digits, sizes = _digits()
    out = np.zeros((len(ids), 7), np.uint8)
    out[:, :6] = digits[ids]
    out[:, 6] = ord(",")
    last = np.append(place[1:] != place[:-1], True)[:len(ids)]
    out[last, 6] = np.where(place[last] % 2 == 0, ord("|"), ord(";"))
    kept = out != 0
    ends = np.concatenate([[0], np.cumsum(sizes[ids] + 1)])
    return out[kept], ends[np.searchsorted(place, 2 * text_groups)]


def _with_space(texts: pa.Array) -> pa.Array:
    """Each text after one space; null and empty texts are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    return pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))


def _same_bytes(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, ends: np.ndarray, kind: str, path: str) -> np.ndarray:
    """Whether the tokens of each text join up to its bytes."""
    sizes, starts, content = _lengths_and_bytes(kind, path)
    each = sizes[ids]
    token_ends = np.concatenate([[0], np.cumsum(each)])
    own = token_ends[ends]
    right = np.diff(own) == np.diff(offsets)
    if right.all():
        joined = content[np.repeat(starts[ids] - token_ends[:-1], each) + np.arange(token_ends[-1])]
        wrong = np.flatnonzero(joined != data)
        right[np.searchsorted(offsets, wrong, "right") - 1] = False
        return right
    text = data.tobytes()
    tokens = lambda i: b"".join(content[starts[t]:starts[t] + sizes[t]].tobytes() for t in ids[ends[i]:ends[i + 1]])
    return np.array([right[i] and tokens(i) == text[offsets[i]:offsets[i + 1]] for i in range(len(right))])


def _pick(values: np.ndarray, ends: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the kept texts; the others become empty."""
    sizes = np.where(kept, np.diff(ends), 0)
    return values[np.repeat(kept, np.diff(ends))], np.concatenate([[0], np.cumsum(sizes)])


def aligned_slice(data: np.ndarray, offsets: np.ndarray, byte_path: str, piece_path: str) -> dict[str, np.ndarray | list]:
    """Groups and links of the texts of one slice, each of which starts with a space or is empty."""
    a_ids, a_ends = byte_bpe(byte_path).encode_plain(data, offsets)
    b_ids, b_ends = piece_bpe(piece_path).encode_spaced(data, offsets)
    a_ids = a_ids.astype(np.int64)
    right = (_same_bytes(data, offsets, a_ids, a_ends, "bytes", byte_path) & _same_bytes(data, offsets, b_ids, b_ends, "pieces", piece_path))
    a_ids, a_ends = _pick(a_ids, a_ends, right)
    b_ids, b_ends = _pick(b_ids, b_ends, right)
    a, b = overlap_links(_lengths_and_bytes("bytes", byte_path)[0][a_ids], _lengths_and_bytes("pieces", piece_path)[0][b_ids])
    of_a, of_b, groups = token_groups(a, b, len(a_ids), len(b_ids))
    text_groups = np.append(of_a, groups)[a_ends]
    written, written_ends = _written(of_a, a_ids, of_b, b_ids, text_groups)
    shas = [hashlib.sha256(written[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(written_ends[:-1], written_ends[1:])]
    group, pair, times = group_links(of_a, a_ids, of_b, b_ids, groups)
    pairs, code = np.unique(pair, return_inverse=True)
    text = np.searchsorted(text_groups, group, "right") - 1
    text, code, times = _summed(text, code, times, 32)
    ends = np.searchsorted(text, np.arange(len(offsets)))
    return {"n_a": np.diff(a_ends), "n_b": np.diff(b_ends), "n_groups": np.diff(text_groups), "groups_sha256": shas,
            "pairs": pairs, "documents": np.bincount(code, minlength=len(pairs)), "ends": ends, "codes": code, "times": times}


#: A row per text.  ``codes`` are places in the id pairs of its slice, which the slice's first row holds.
_ALIGNED = ("slice long, id long, n_a long, n_b long, n_groups long, groups_sha256 string, codes array<long>, times array<long>, "
            "pairs array<long>, documents array<long>")
_TOTALS = "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _total(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """The texts of one slice with the counts of their links."""
    count, best = np.zeros((2, counts.num_rows), np.int64)
    code = counts["code"].to_numpy()
    count[code], best[code] = counts["count"].to_numpy(), counts["best"].to_numpy()
    codes, times = (texts[name].combine_chunks() for name in ("codes", "times"))
    ends = np.concatenate([[0], np.cumsum(codes.value_lengths().to_numpy())])
    codes, times = codes.flatten().to_numpy(), times.flatten().to_numpy()
    sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[ends]) for x in (times, times * best[codes], times * count[codes])]
    names = ["id", "n_a", "n_b", "n_groups"]
    return pa.table([*[texts[n] for n in names], *map(pa.array, sums), texts["groups_sha256"]], [*names, "n_links", "n_best", "count_sum", "groups_sha256"])


def aligned_tokens(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    ``byte_path`` is a byte-level BPE file (A), ``piece_path`` a sentencepiece
    BPE model that adds a space in front (B).  A link is a pair of token
    occurrences in one group; its count is the number of rows that link the
    same ids.  n_best counts links whose count is the highest of their A id,
    count_sum adds up the counts of all links.  Null and empty texts, and texts
    that a tokenizer doesn't give back byte by byte, have no tokens: zeros and
    an empty hash.  Repeated and null ids are kept, a row each.  A text is held whole
    in one task, with about a hundred times its size in memory.
    """
    def align(batches):
        task, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, last, _, _ in slices(batch.column(1), ALIGNED_BYTES):
                _, n, data, offsets = next(slices(_with_space(batch.column(1)[first:last]), 1 << 62))
                found = aligned_slice(data, offsets, byte_path, piece_path)
                number += 1
                per_slice = np.append(0, np.full(n, len(found["pairs"])))
                yield pa.RecordBatch.from_pydict({
                    "slice": np.full(n, (task << 32) | number), "id": batch.column(0)[first:last],
                    **{name: found[name] for name in ("n_a", "n_b", "n_groups", "groups_sha256")},
                    **{name: lists(found[name], found["ends"]) for name in ("codes", "times")},
                    **{name: lists(found[name], per_slice) for name in ("pairs", "documents")}})

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    aligned = materialize(texts.mapInArrow(align, _ALIGNED), "aligned-tokens")
    held = aligned.select("slice", F.posexplode(F.arrays_zip("pairs", "documents")).alias("code", "x")).select("slice", "code", "x.*")
    counts = held.groupBy(F.col("pairs").alias("pair")).agg(F.sum("documents").alias("count"))
    counts = materialize(counts.withColumn("a", F.shiftright("pair", ID_BITS)), "pair-counts")
    # Rows per A id are bounded by the other vocabulary.
    counts = counts.join(counts.groupBy("a").agg(F.max("count").alias("highest")), "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    back = held.select("slice", "code", F.col("pairs").alias("pair")).join(counts, "pair").select(F.col("slice").alias("of"), "code", "count", "best")
    return (aligned.drop("pairs", "documents").groupBy("slice").cogroup(back.groupBy("of")).applyInArrow(_total, _TOTALS)
            .withColumnRenamed("id", id_col))
