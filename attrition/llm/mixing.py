"""Mixing of sources to target weights: how often each document is repeated.

Tokens are summed per source, a source's repetition rate is its target over
its size, and every document is emitted ``floor(rate)`` times plus one more
time with probability equal to the fraction, decided by a seeded hash of its
id.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition.llm.text import WORD_PATTERN
from attrition.session import materialize

#: Weights of the sources in code-point order, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: A source is repeated at most this many times.
MOST_REPEATS = 3


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    Targets share the total of all sizes by weight.  A target stops at
    ``most`` times its source's size and the excess is shared anew by weight
    among the others, until no target is above its limit.  Only one row per
    source is ranked, after sizes were summed where the rows are.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    table = materialize(totals.select("source", "source_size", F.lit(float(most)).alias("most"),
                                      F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1)
                                      .alias("weight")), "source-weights")
    # A source reaches its limit once words per weight exceed most * size / weight.
    level, capped = 0.0, -1
    limit = F.col("most") * F.col("source_size")
    while True:
        full = limit < F.col("weight") * F.lit(level)
        row = table.agg(F.sum("source_size"), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight"))),
                        F.count(F.when(full, 1))).first()
        total, used, open_weight, now = row[0] or 0, row[1] or 0.0, row[2] or 0.0, row[3]
        if now == capped or not open_weight:
            break
        level, capped = (total - used) / open_weight, now
    return table.select("source", "source_size", F.least(limit, F.col("weight") * F.lit(level)).alias("target"))


def _copies(most: int, seed: int) -> Column:
    """How often a row with columns ``id`` and ``source`` is taken, once it is joined with its source's targets."""
    rate = F.least(F.lit(float(most)), F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                   .otherwise(F.lit(0.0)))
    # 53 bits of the hash give an even number in [0, 1).
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + F.when(chance < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def _with_targets(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Rows joined with their source's targets.  One row per source: adaptive execution broadcasts it when it is small."""
    return rows.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
          weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS, seed: int = 11) -> DataFrame:
    """One row per row of ``docs``: id, size, source_size, target and copies.

    size counts the words of the text; null and empty texts count 0 and are
    kept with rate 0 where their whole source is empty.  Null is a source of
    its own, the last in order.  Reruns agree, as the extra copy depends on the
    seed and the id alone; rows that repeat an id, or have none, share its decision.
    """
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    sizes = materialize(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), words.alias("size")),
                        "document-sizes")
    targets = source_targets(sizes, weights, most)
    return _with_targets(sizes, targets).select(F.col("id").alias(id_col), "size", "source_size", "target", _copies(most, seed).alias("copies"))


def repeat_to_targets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                      weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS, seed: int = 11) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it.

    Rows that repeat an id, or have none, share its decision, and each counts
    for itself.  Rows without words stay as they are, once each: they weigh
    nothing in the mix.  ``docs`` is read twice; its texts are shuffled only if there
    are too many sources to broadcast.
    """
    word = F.regexp_count(F.col(text_col), F.lit(WORD_PATTERN))
    targets = source_targets(docs.select(F.col(source_col).alias("source"), F.coalesce(word, F.lit(0)).cast("long").alias("size")), weights, most)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       F.coalesce(F.col(text_col).rlike(WORD_PATTERN), F.lit(False)).alias("counts"))
    times = F.when(F.col("counts"), _copies(most, seed)).otherwise(1)
    return (_with_targets(rows, targets).select("row", F.explode(F.array_repeat(F.lit(0), times)))
            .select(*[F.col("row")[c].alias(c) for c in docs.columns]))
