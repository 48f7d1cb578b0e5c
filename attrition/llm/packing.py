"""Best-fit packing of token sequences, in bulk-synchronous rounds.

Each round sorts the open pieces and the gaps of all sequences by size and
sweeps both from the largest down: a gap opens one level, a piece closes the
latest open one, which is the smallest gap that still takes it.  Pieces that
compete for the same gaps are told apart by their rank within a size.  Matched
pieces are placed, gaps shrink, and the next round matches what is left.

Only counts per size reach the driver, at most two per token of the sequence
length.  Pieces and gaps stay distributed; ranks of a size that many pieces
share are computed in blocks.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.llm.text import slices
from attrition.llm.tokens import byte_bpe
from attrition.session import materialize

#: Pieces of equal size are ranked in blocks of about this many.
RANK_BLOCK = 100_000


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 2, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Cut each text's token ids, followed by ``end_id``, into pieces of ``length``.

    One row per piece: id, piece (from 0), start, length and ids_crc32, the
    checksum of its ids as little-endian 32-bit integers.  Only longer
    texts are cut; their first piece takes the remainder.  A null text is
    empty and gives one piece that holds ``end_id``.
    """
    def pieces(batches):
        encoder = byte_bpe(tokenizer)
        for batch in batches:
            for first, last, data, offsets in slices(batch.column(1)):
                ids, ends = encoder.encode(data, offsets)
                rows, starts, sizes, sums = [], [], [], []
                for i in range(last - first):
                    own = np.append(ids[ends[i]:ends[i + 1]], np.uint32(end_id)).astype("<u4")
                    cut = len(own) % length or length
                    bounds = [0, *range(cut, len(own) + 1, length)]
                    rows.append(len(bounds) - 1)
                    for a, b in zip(bounds, bounds[1:]):
                        starts.append(a)
                        sizes.append(b - a)
                        sums.append(zlib.crc32(own[a:b]))
                count = np.array(rows)
                number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.repeat(np.arange(first, last), count))), pa.array(number.astype(np.int32)),
                     pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())],
                    ["id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    out = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        pieces, f"id {kind}, piece int, start long, length long, ids_crc32 long")
    return out.withColumnRenamed("id", id_col)


def _counts(left: DataFrame, gaps: DataFrame | None) -> tuple[dict[int, int], dict[int, int]]:
    """Pieces and gaps per size; there are at most as many sizes as tokens in a sequence."""
    sizes = left.select(F.lit(True).alias("is_piece"), "size")
    if gaps is not None:
        sizes = sizes.unionByName(gaps.select(F.lit(False).alias("is_piece"), F.col("free").alias("size")))
    rows = sizes.groupBy("is_piece", "size").count().collect()
    return {r[1]: r[2] for r in rows if r[0]}, {r[1]: r[2] for r in rows if not r[0]}


def sequences_needed(wanted: dict[int, int], free: dict[int, int], length: int) -> int:
    """New sequences that the open pieces need at least, whatever the packing; 0 only if the largest piece fits in a gap.

    Pieces from a size on fit only in gaps from that size on.  Both their
    volume and their number can ask for more than these gaps hold.
    """
    sizes, counts = (np.array(list(x), np.int64) for x in (wanted.keys(), wanted.values()))
    gaps, gap_counts = (np.array(list(x), np.int64) for x in (free.keys(), free.values()))
    needed = 0
    for size in wanted:
        pieces, room = np.where(sizes >= size, counts, 0), np.where(gaps >= size, gap_counts, 0)
        volume, number = int(pieces @ sizes - room @ gaps), int(pieces.sum() - room @ (gaps // size))
        needed = max(needed, math.ceil(volume / length), math.ceil(number / (length // size)))
    return needed


def _ranked(rows: DataFrame, many: bool) -> DataFrame:
    """Add ``rank`` from 1 within (is_piece, size); rows name the ``blocks`` of their size.

    ``many`` tells whether any size has more than one block, whose ranks then
    go on from the blocks before.
    """
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("key", "slot"), F.col("blocks")))
    inside = Window.partitionBy("is_piece", "size", "block").orderBy("key", "slot")
    ranked = dealt.withColumn("rank", F.row_number().over(inside))
    if not many:
        return ranked
    before = (dealt.groupBy("is_piece", "size", "block").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("before", F.sum("n").over(Window.partitionBy("is_piece", "size").orderBy("block")) - F.col("n")))
    return ranked.join(before.drop("n"), ["is_piece", "size", "block"]).withColumn("rank", F.col("rank") + F.col("before")).drop("before")


def best_fit(pieces: DataFrame, length: int = 1024) -> DataFrame:
    """(key, sequence_id, offset) for each row of ``pieces`` (key, size), sizes from 1 to ``length``.

    Keys must be unique.  Offsets of a sequence have no gaps from 0.  A round
    opens only as many sequences as the open pieces need in any packing.
    """
    spark = pieces.sparkSession
    left, gaps, opened, placed = pieces.select("key", "size"), None, 0, None
    while True:
        wanted, free = _counts(left, gaps)
        if not wanted:
            break
        free = {s: n for s, n in free.items() if s >= min(wanted)}
        count, largest = sum(wanted.values()), max(wanted)
        more = sequences_needed(wanted, free, length)
        # A large gap takes several pieces in one round, each in a slot of its own.
        most = max(1, math.ceil(2 * count / (sum(free.values()) + more)))
        new = spark.range(opened, opened + more).select(F.col("id").alias("sequence_id"), F.lit(length).cast("long").alias("free"))
        gaps, opened = gaps.unionByName(new) if opened else new, opened + more
        share = lambda size: max(1, min(size // largest, most))
        slot_sizes: dict[int, int] = {}
        for size, n in [*free.items(), (length, more)]:
            slot_sizes[size // share(size)] = slot_sizes.get(size // share(size), 0) + n * share(size)
        slots = (gaps.where(F.col("free") >= min(wanted))
                 .withColumn("slots", F.greatest(F.lit(1), F.least(F.floor(F.col("free") / largest), F.lit(most))))
                 .select(F.lit(False).alias("is_piece"), F.floor(F.col("free") / F.col("slots")).alias("size"),
                         F.col("sequence_id").alias("key"), F.explode(F.sequence(F.lit(1).cast("long"), "slots")).alias("slot")))
        # Levels: slots of a size pile up on the open ones, then pieces of that size take from the top.
        open_slots, sweep = 0, []
        for size in sorted({*wanted, *slot_sizes}, reverse=True):
            top = open_slots + slot_sizes.get(size, 0)
            sweep += [(is_piece, size, open_slots, top, math.ceil(n / RANK_BLOCK))
                      for is_piece, n in ((True, wanted.get(size, 0)), (False, slot_sizes.get(size, 0))) if n]
            open_slots = max(0, top - wanted.get(size, 0))
        levels = F.broadcast(spark.createDataFrame(sweep, "is_piece boolean, size long, below long, top long, blocks long"))
        rows = slots.unionByName(left.select(F.lit(True).alias("is_piece"), "size", "key", F.lit(0).cast("long").alias("slot")))
        level = F.when(F.col("is_piece"), F.col("top") - F.col("rank") + 1).otherwise(F.col("below") + F.col("rank"))
        ranked = materialize(_ranked(rows.join(levels, ["is_piece", "size"]), any(r[4] > 1 for r in sweep))
                             .select("is_piece", "size", "key", "slot", level.alias("level")), "packing-ranks")
        taken = Window.partitionBy("level").orderBy(F.desc("size"), "is_piece")
        matched = (ranked.where("level > 0")
                   .select("is_piece", "key", "size", F.lag("key").over(taken).alias("sequence_id"), F.lag("slot").over(taken).alias("slot"))
                   .where("is_piece").drop("is_piece"))
        within = Window.partitionBy("sequence_id").orderBy("slot")
        fitted = materialize(matched.join(gaps, "sequence_id")
                             .select("key", "sequence_id", "size", (length - F.col("free") + F.sum("size").over(within) - F.col("size")).alias("offset")),
                             "packing-places")
        gaps = materialize(gaps.unionByName(fitted.select("sequence_id", (-F.col("size")).alias("free")))
                           .groupBy("sequence_id").agg(F.sum("free").alias("free")).where("free > 0"), "packing-gaps")
        left = ranked.where("is_piece and level <= 0").select("key", "size")
        fitted = fitted.select("key", "sequence_id", "offset")
        placed = fitted if placed is None else placed.unionByName(fitted)
    return placed if placed is not None else pieces.select("key", F.col("key").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 2, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``token_pieces`` of all texts with the sequence_id and offset where each piece lies.

    Every row of ``docs`` is packed, rows with a null id and repeated rows
    included.  Whole pieces of ``length`` tokens fill a sequence each; the
    others are packed by best fit.  Other columns of ``docs`` are not read.
    """
    pieces = materialize(token_pieces(docs, tokenizer, length, end_id, id_col, text_col)
                         .withColumn("key", F.monotonically_increasing_id()), "token-pieces")
    whole = pieces.where(F.col("length") == length).withColumns({"sequence_id": -1 - F.col("key"), "offset": F.lit(0).cast("long")})
    part = pieces.where(F.col("length") < length)
    places = best_fit(part.select("key", F.col("length").alias("size")), length)
    return whole.unionByName(part.join(places, "key")).drop("key")
