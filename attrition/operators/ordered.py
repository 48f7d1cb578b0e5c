"""Exact running totals and positions over a global order, without a single-task window.

``Window.orderBy`` without a partition moves every row to one task.  Here
rows are first cut into buckets that follow the order (quantile edges of
the order value), each bucket is totalled, running offsets are taken over
the small bucket table, and the final window runs inside each bucket.  The
bucket count grows with the input, so every window partition stays near
``rows_per_bucket`` rows whatever the table size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.session import materialize

ROWS_PER_BUCKET = 1_000_000
BUCKET = "__bucket"


def _edges(df: DataFrame, column: str, n_buckets: int) -> list[float]:
    probs = [i / n_buckets for i in range(1, n_buckets)]
    qs = df.approxQuantile(column, probs, 1.0 / (4 * n_buckets))
    edges = sorted({float(q) for q in qs if q is not None and not math.isnan(q)})
    return edges


def with_order_buckets(df: DataFrame, column: str, rows_per_bucket: int = ROWS_PER_BUCKET,
                       n_rows: int | None = None) -> DataFrame:
    """Add ``__bucket``: an integer that never decreases as ``column`` grows.

    Edges are approximate quantiles, so buckets hold similar row counts.  Null
    order values go to bucket -1.
    """
    if n_rows is None:
        n_rows = df.count()
    n_buckets = max(1, math.ceil(n_rows / rows_per_bucket))
    if n_buckets == 1:
        return df.withColumn(BUCKET, F.when(F.col(column).isNull(), F.lit(-1)).otherwise(F.lit(0)))
    edges = _edges(df, column, n_buckets)
    splits = [-math.inf] + edges + [math.inf]
    key = "__order_value"
    b = Bucketizer(splits=splits, inputCol=key, outputCol="__b", handleInvalid="keep")
    out = b.transform(df.withColumn(key, F.col(column).cast("double")))
    return (out.withColumn(BUCKET, F.when(F.col(column).isNull(), F.lit(-1))
                           .otherwise(F.col("__b").cast("int")))
            .drop("__b", key))


def sums_above(df: DataFrame, group: Sequence[str], order: str, values: Sequence[str],
               rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """For rows with distinct ``order`` values within each group, add per value column ``v``:

    ``v_above``, the sum of ``v`` over the group's rows with a strictly greater
    order value, and ``v_total``, the group's sum.  Order values must be
    distinct within a group (aggregate first).
    """
    group = list(group)
    # The input is read four times below; write it once to the checkpoint
    # folder so its upstream plan runs once.
    df = materialize(df, "running-totals")
    b = with_order_buckets(df, order, rows_per_bucket)
    totals = b.groupBy(*group, BUCKET).agg(*[F.sum(v).alias(f"__bt_{v}") for v in values])
    w_above = (Window.partitionBy(*group).orderBy(F.desc(BUCKET))
               .rowsBetween(Window.unboundedPreceding, -1))
    w_all = Window.partitionBy(*group)
    offsets = totals.select(
        *group, BUCKET,
        *[F.coalesce(F.sum(f"__bt_{v}").over(w_above), F.lit(0)).alias(f"__off_{v}") for v in values],
        *[F.sum(f"__bt_{v}").over(w_all).alias(f"{v}_total") for v in values])
    # groups x buckets rows: adaptive execution broadcasts it when it is small.
    joined = b.join(offsets, on=[*group, BUCKET])
    w_in = (Window.partitionBy(*group, BUCKET).orderBy(F.desc(order))
            .rowsBetween(Window.unboundedPreceding, -1))
    out = joined.select(
        *[c for c in df.columns],
        *[(F.col(f"__off_{v}") + F.coalesce(F.sum(v).over(w_in), F.lit(0))).alias(f"{v}_above")
          for v in values],
        *[F.col(f"{v}_total") for v in values])
    return out


def positions(df: DataFrame, order: str, tie: Sequence[str], rows_per_bucket: int = ROWS_PER_BUCKET,
              n_rows: int | None = None, weight: str | None = None) -> DataFrame:
    """Add ``position``: the number of rows before each row in ascending (order, tie), exact and gap-free.

    ``order`` must be a 64-bit hash: its range is cut evenly, so buckets
    balance without a pass for quantiles.  ``tie`` must make (order, tie)
    unique.  With ``weight`` a row stands for that many rows.
    """
    n_buckets = max(1, math.ceil((df.count() if n_rows is None else n_rows) / rows_per_bucket))
    size = F.col(weight) if weight else F.lit(1)
    b = df.withColumn(BUCKET, F.floor(F.col(order).cast("double") / F.lit(2.0 ** 64) * n_buckets))
    counts = b.groupBy(BUCKET).agg(F.sum(size).alias("__n"))
    w = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(BUCKET, F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__off"))
    w_in = Window.partitionBy(BUCKET).orderBy(order, *[F.col(f"`{c}`") for c in tie])
    return (b.join(offsets, on=BUCKET).withColumn("position", F.col("__off") + F.sum(size).over(w_in) - size)
            .drop("__off", BUCKET))


def with_row_ids(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Give every row a unique id and write the result once, so ids never change on re-reads.

    ``monotonically_increasing_id`` depends on how rows land in partitions;
    writing the rows with their ids to the checkpoint folder pins them for
    every later pass, retries included.
    """
    return materialize(df.withColumn(name, F.monotonically_increasing_id()), "row-ids")


def content_hash(df: DataFrame, seed: int) -> F.Column:
    """A seeded hash of a row's content.

    Numbers are hashed as doubles rounded to six decimals, because the last
    bits of a sum depend on the order in which Spark adds.
    """
    parts = [F.round(F.col(f"`{c}`").cast("double"), 6) + F.lit(0.0) if kind != "string" else F.col(f"`{c}`")
             for c, kind in df.dtypes]
    return F.xxhash64(F.lit(int(seed)), *parts)


def split_by_position(df: DataFrame, cuts: Sequence[float], names: Sequence[str], seed: int,
                      column: str = "split", round_up_first: bool = True) -> DataFrame:
    """Assign each row to a named slice of a seeded random order with exact slice sizes.

    With n rows, slice i ends at ``ceil(cuts[i] * n)`` (or ``int(...)`` when
    ``round_up_first`` is false).  The order is a hash of the row's content,
    so the result depends neither on partitioning nor on where rows are
    stored.  Only hashes are shuffled, to find those at which slices end; the
    rows are then labelled where they lie.  Rows that share such a hash are
    nearly always identical and so interchangeable; they are counted, not
    ordered one by one.  ``df`` holds numbers and text.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    order, position, copies = F.col("__order"), F.col("position"), F.col("__rows")
    rows = materialize(df.withColumn("__order", content_hash(df, seed)), "hashed-rows")
    hashes = materialize(rows.groupBy("__order").agg(F.count(F.lit(1)).alias("__rows")), "row-hashes")
    distinct, n = hashes.agg(F.count(F.lit(1)), F.coalesce(F.sum("__rows"), F.lit(0))).first()
    ends = [(math.ceil(c * n) if round_up_first else int(c * n)) for c in cuts]
    at_end = [(position <= e) & (position + copies > e) for e in ends]
    edges = positions(hashes, "__order", [], n_rows=distinct, weight="__rows").where(reduce(or_, at_end)).collect()

    name = F.lit(names[-1])
    for end, slice_name in reversed(list(zip(ends, names))):
        # The first hash that isn't wholly before the end; none if the slice reaches the last row.
        edge = next((r["__order"] for r in edges if r.position <= end < r.position + r["__rows"]), None)
        name = F.lit(slice_name) if edge is None else F.when(order < edge, slice_name).otherwise(name)
    divided = {r["__order"]: r.position for r in edges if any(r.position < e < r.position + r["__rows"] for e in ends)}
    whole = rows.where(~order.isin(*divided)) if divided else rows
    out = whole.select(*cols, name.alias(column))
    if not divided:
        return out
    same = rows.where(order.isin(*divided)).groupBy("__order", *cols).agg(F.count(F.lit(1)).alias("__rows"))
    start = F.coalesce(*[F.when(order == h, F.lit(p)) for h, p in divided.items()])
    last = start + F.sum("__rows").over(Window.partitionBy("__order").orderBy(*cols))
    bounds = [0, *ends, n]
    slices = F.array(*[F.struct(F.lit(slice_name).alias(column), (F.least("__last", F.lit(b)) - F.greatest(F.col("__last") - copies, F.lit(a)))
                                .cast("int").alias("__copies")) for slice_name, a, b in zip(names, bounds, bounds[1:])])
    parts = (same.withColumn("__last", last).select(*cols, F.inline(F.filter(slices, lambda x: x["__copies"] > 0)))
             .select(*cols, column, F.explode(F.array_repeat(F.lit(1), F.col("__copies"))).alias("__copy")).drop("__copy"))
    return out.unionByName(parts)


def split_train_validation(df: DataFrame, validation_fraction: float = 0.2, seed: int = 1729) -> DataFrame:
    """Random, unstratified split: ``ceil(fraction * n)`` rows get 'validation', the rest 'train'."""
    return split_by_position(df, [validation_fraction], ["validation", "train"], seed)


def split_three_way(df: DataFrame, seed: int = 1729) -> DataFrame:
    """Seeded shuffle cut at int(0.7 n) and int(0.9 n): 'train', 'eval' and 'test'."""
    return split_by_position(df, [0.7, 0.9], ["train", "eval", "test"], seed, round_up_first=False)


def sample_exact(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, chosen by a seeded hash of the row.

    Rows are ordered by a hash of the seed and all their columns, then by the
    columns themselves; only identical rows tie, and those are
    interchangeable, so the sample's content does not depend on partitioning
    or retries.  Planned as a distributed top-k: each task keeps ``n`` rows.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    return (df.withColumn("__order", F.xxhash64(F.lit(int(seed)), *cols))
            .orderBy("__order", *cols).limit(n).drop("__order"))
