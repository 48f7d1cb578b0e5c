"""Cut-offs of a score that are best for some worth of a hit, and ranking curves without needless points."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.operators.metrics import threshold_table
from attrition.operators.ordered import BUCKET, with_order_buckets

Point = tuple[int, int, float | None]


def lower_hull(points: Iterable[Point]) -> list[Point]:
    """The corners of the lower convex hull of (tp, fp, threshold) points, by rising tp.

    Points on a line between two others are no corners.  Of equal tp only the least fp counts.
    """
    hull: list[Point] = []
    for p in sorted(points, key=lambda p: p[:2]):
        if hull and hull[-1][0] == p[0]:
            continue
        # Python integers: products of counts may exceed 64 bits.
        while len(hull) > 1 and ((hull[-1][1] - hull[-2][1]) * (p[0] - hull[-1][0]) >= (p[1] - hull[-1][1]) * (hull[-1][0] - hull[-2][0])):
            hull.pop()
        hull.append(p)
    return hull


def best_cutoffs(table: DataFrame) -> DataFrame:
    """(threshold, tp, fp, min_worth, max_worth): the cut-offs with the highest worth * tp - fp over a range of worths.

    ``table`` is that of ``threshold_table``.  The null threshold selects
    nothing.  A task keeps only the hull of the rows it has seen; these hulls, whose corners
    are few, are merged in one task.
    """
    def corners(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hull: list[Point] = []
        for batch in batches:
            hull = lower_hull([*hull, *zip(batch["tp"].tolist(), batch["fp"].tolist(), batch["threshold"].tolist())])
        yield pd.DataFrame(hull, columns=["tp", "fp", "threshold"])

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        points: list[Point] = [(0, 0, None)]
        for batch in batches:
            points = lower_hull([*points, *zip(batch["tp"].tolist(), batch["fp"].tolist(), batch["threshold"].tolist())])
        worth = [0.0] + [(q[1] - p[1]) / (q[0] - p[0]) for p, q in zip(points, points[1:])]
        rows = [(t, tp, fp, low, high) for (tp, fp, t), low, high in zip(points, worth, [*worth[1:], None]) if high is None or high > low]
        yield pd.DataFrame({name: pd.Series([r[i] for r in rows], dtype=kind) for i, (name, kind) in enumerate(
            [("threshold", "Float64"), ("tp", "int64"), ("fp", "int64"), ("min_worth", "float64"), ("max_worth", "Float64")])})

    found = table.select("tp", "fp", "threshold").mapInPandas(corners, "tp long, fp long, threshold double")
    # The point that selects nothing must be there even if the table is empty.
    start = table.sparkSession.range(1).selectExpr("0L as tp", "0L as fp", "cast(null as double) as threshold").where("false")
    return found.unionByName(start).repartition(1).mapInPandas(ranges, "threshold double, tp long, fp long, min_worth double, max_worth double")


def curve_corners(table: DataFrame) -> DataFrame:
    """The rows of ``threshold_table`` without those on a straight line between their neighbours on the ROC curve.

    The steps to a row and to the next one are its own pos and neg and the
    next one's.  Rows are compared within buckets of the threshold, and the last of
    a bucket with the first of the next, so no task holds the whole curve.
    """
    rows = with_order_buckets(table, "threshold")
    firsts = rows.groupBy(BUCKET).agg(F.max_by(F.struct("pos", "neg"), "threshold").alias("first"))
    after = firsts.select(BUCKET, F.lead("first").over(Window.orderBy(F.desc(BUCKET))).alias("after"))
    inside = Window.partitionBy(BUCKET).orderBy(F.desc("threshold"))
    following = rows.join(after, BUCKET).withColumn("next", F.coalesce(F.lead(F.struct("pos", "neg")).over(inside), "after"))
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    straight = wide("pos") * wide("next.neg") == wide("neg") * wide("next.pos")
    return following.where(~F.coalesce(straight, F.lit(False))).select(*table.columns)


def rounded_table(scores: DataFrame, label: str = "label", score: str = "Prob", decimals: int = 9) -> DataFrame:
    """``threshold_table`` of scores rounded to ``decimals``."""
    return threshold_table(scores.select(F.col(label).alias("label"), F.round(score, decimals).alias("Prob")))
