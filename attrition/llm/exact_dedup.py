"""Exact copies of texts, found through a minimal perfect hash over the digests known so far.

Texts are equal when they are identical after each run of white space became
one space; a text is known by the SHA-256 digest of that form.  The digests of
earlier texts make an index: dealt into shards of bounded size, each with a
hash function that gives every known digest a slot of its own and leaves no
slot empty.  A slot holds the whole digest, the id of the text that stays and
its number of copies.  Any other digest lands on some slot too, or on none, so
a hit counts only if all 32 bytes agree.  Digests without a hit are new texts
and form groups of their own.

Only distinct digests, counted where their rows lie, are looked up.  The rows
then fetch their group: groups that hold a noticeable share of all rows are so
few that they are broadcast, all others are joined by digest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.llm.text import mix
from attrition.session import materialize

#: Digests of one shard of the index, about; a task holds one shard at a time.
SHARD_KEYS = 16_384
#: Bits of a level of the hash function per digest that it has to place.
BITS_PER_KEY = 2
#: Groups with more than this share of all rows are broadcast; there are fewer than its inverse.
LARGE_SHARE = 1 / 200

WHITE_SPACE = r"[\x20\x09-\x0D]+"
GROUP = "digest binary, id long, copies long"


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, digest) per row.  Null texts count as empty."""
    normal = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, " ")
    return docs.select(F.col(id_col).cast("long").alias("id"), F.unhex(F.sha2(normal, 256)).alias("digest"))


def distinct_digests(rows: DataFrame) -> DataFrame:
    """(digest, id, copies): the smallest id of each digest and its number of rows."""
    return rows.groupBy("digest").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))


def _words(digests: pa.ChunkedArray) -> np.ndarray:
    """The digests as rows of four 64-bit integers."""
    whole = digests.combine_chunks().cast(pa.large_binary())
    if isinstance(whole, pa.ChunkedArray):
        whole = pa.concat_arrays(whole.chunks) if whole.num_chunks else pa.array([], pa.large_binary())
    if not len(whole):
        return np.zeros((0, 4), np.uint64)
    offsets = np.frombuffer(whole.buffers()[1], np.int64)[whole.offset:whole.offset + len(whole) + 1]
    return np.frombuffer(whole.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].copy().view(np.uint64).reshape(-1, 4)


def _bits_at(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """The bit of level ``level`` (of ``size`` bits) that each digest falls on."""
    value = np.full(len(words), level + 1, np.uint64)
    for i in range(4):
        value = mix(value ^ words[:, i])
    return (((value >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)).astype(np.int64)


def perfect_hash(words: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """(levels, order): a minimal perfect hash function of distinct digests, and the digest of every slot.

    Digests that fall on a bit alone keep it; the others try the next level.
    A digest's slot is the number of kept bits before its own.
    """
    levels, order, left = [], [], np.arange(len(words))
    while len(left):
        size = max(64, BITS_PER_KEY * len(left))
        at = _bits_at(words[left], len(levels), size)
        kept = np.bincount(at, minlength=size) == 1
        alone = kept[at]
        order.append(left[alone][np.argsort(at[alone])])
        levels.append(kept)
        left = left[~alone]
    return levels, np.concatenate([*order, np.zeros(0, np.int64)]).astype(np.int64)


def slots(words: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """The slot of each digest, -1 for some that the function was not built over; the others of those get any slot."""
    out, left, before = np.full(len(words), -1), np.arange(len(words)), 0
    for level, kept in enumerate(levels):
        at = _bits_at(words[left], level, len(kept))
        rank = np.cumsum(kept)
        hit = kept[at]
        out[left[hit]] = before + rank[at[hit]] - 1
        left, before = left[~hit], before + int(rank[-1])
    return out


def _shard(shards: int | Column) -> Column:
    return F.pmod(F.xxhash64("digest"), shards if isinstance(shards, Column) else F.lit(shards))


def _list(values: pa.ChunkedArray, kind: pa.DataType) -> pa.Array:
    """One list that holds a whole column."""
    flat = pa.concat_arrays(values.chunks) if values.num_chunks else pa.array([], kind)
    return pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), flat.cast(kind))


def build_index(groups: DataFrame, expected: int = 0) -> DataFrame:
    """The index over (digest, id, copies) rows with distinct digests, one row per shard.

    Write it as a table to use it again.  ``expected`` is the number of
    digests that a later batch may bring, if that is more than the index has:
    a task holds one shard and the part of the batch that it is asked about.
    """
    groups = materialize(groups, "known-digests")
    shards = max(1, -(-max(groups.count(), expected) // SHARD_KEYS))

    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        levels, order = perfect_hash(_words(table["digest"]))
        own = table.take(pa.array(order))
        return pa.table({
            "shard": pa.array([key[0].as_py()], pa.int64()), "shards": pa.array([shards], pa.int64()),
            "levels": pa.array([[np.packbits(kept, bitorder="little").tobytes() for kept in levels]], pa.list_(pa.binary())),
            "sizes": pa.array([[len(kept) for kept in levels]], pa.list_(pa.int64())),
            "digests": _list(own["digest"], pa.binary()), "ids": _list(own["id"], pa.int64()), "copies": _list(own["copies"], pa.int64())})

    schema = "shard long, shards long, levels array<binary>, sizes array<long>, digests array<binary>, ids array<long>, copies array<long>"
    return groups.withColumn("shard", _shard(shards)).groupBy("shard").applyInArrow(build, schema)


def _looked_up(batch: pa.Table, shard: pa.Table) -> pa.Table:
    """The groups of a shard with the batch's copies counted in, then the batch's groups that it doesn't know."""
    batch = batch.select(["digest", "id", "copies"])
    if not shard.num_rows:
        return batch.append_column("known", pa.array(np.zeros(batch.num_rows, bool)))
    digests, ids, copies = (shard[name].chunk(0)[0].values for name in ("digests", "ids", "copies"))
    levels = [np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little", count=size).astype(bool)
              for bits, size in zip(shard["levels"][0].as_py(), shard["sizes"][0].as_py())]
    asked, stored = _words(batch["digest"]), _words(pa.chunked_array([digests]))
    slot = slots(asked, levels)
    same = (slot >= 0) & (stored[slot] == asked).all(axis=1)
    # Digests of the batch are distinct, so each slot is hit at most once.
    last = np.iinfo(np.int64).max
    stays, total = (pc.fill_null(ids, last).to_numpy().copy(), copies.to_numpy().copy())
    own = pc.fill_null(batch["id"], last).to_numpy()
    stays[slot[same]] = np.minimum(stays[slot[same]], own[same])
    total[slot[same]] += batch["copies"].to_numpy()[same]
    known = pa.table({"digest": digests, "id": pa.array(stays, mask=stays == last), "copies": total, "known": np.ones(len(total), bool)})
    new = batch.filter(pa.array(~same))
    return pa.concat_tables([known, new.append_column("known", pa.array(np.zeros(new.num_rows, bool)))])


def look_up(groups: DataFrame, index: DataFrame) -> DataFrame:
    """(digest, id, copies, known): the groups of an index and of a batch with distinct digests, each once.

    Groups of the index count the batch's copies in and may get a smaller id.
    known is false for groups that the index doesn't have.
    """
    shards = index.agg(F.max("shards")).first()[0] or 1
    return (groups.withColumn("shard", _shard(shards)).groupBy("shard").cogroup(index.groupBy("shard"))
            .applyInArrow(_looked_up, f"{GROUP}, known boolean"))


def exact_copies(docs: DataFrame, earlier: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) per row of ``docs``.

    Rows that meet ``earlier`` (a condition on ``id``) make the index, in which
    the others are looked up; the result is the same wherever the line is
    drawn.  Of equal texts the row with the smallest id stays.  A null text
    counts as empty.  A row without id stays only if no row of its group has
    one, and rows that repeat the staying id all stay.
    """
    rows = materialize(text_digests(docs, id_col, text_col), "text-digests")
    old = F.coalesce(earlier, F.lit(False))
    batch = materialize(distinct_digests(rows.where(~old)), "batch-digests")
    index = materialize(build_index(distinct_digests(rows.where(old)), batch.count()), "digest-index")
    groups = materialize(look_up(batch, index).select("digest", F.col("id").alias("keep_id"), F.col("copies").alias("group_size")), "text-groups")
    large = F.col("group_size") > max(1, int(rows.count() * LARGE_SHARE))
    found = rows.join(F.broadcast(groups.where(large)), "digest", "left")
    both = (found.where("group_size is not null")
            .unionByName(found.where("group_size is null").select("id", "digest").join(groups.where(~large), "digest")))
    return both.select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                       F.lower(F.hex("digest")).alias("text_sha256"))


def new_texts(docs: DataFrame, index: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is not in ``index``, only the smallest id of each text."""
    groups = look_up(distinct_digests(text_digests(docs, id_col, text_col)), index).where("not known")
    return docs.join(groups.select(F.col("id").alias("__stays")), F.col(id_col).eqNullSafe(F.col("__stays")), "left_semi")
