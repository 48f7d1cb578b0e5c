"""Clusters of vectors around centroids, in exact integer arithmetic on column expressions.

Components become integers, so neither the order of rows nor of additions
changes a result.  The centroids of a round are literals in the expression
that finds each vector's nearest one; one aggregation then sums every component per cluster.
Only those sums, one row per cluster, reach the driver.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.session import materialize

#: Quantised components lie within this bound, so that squared distances fit into 64 bits.
LARGEST = 1 << 24


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int, scale: int) -> DataFrame:
    """(id, vector): components as floor(scale * x), of the vectors with ``dimensions`` finite components.

    Null components and vectors go, and so do vectors with a component beyond ``LARGEST`` after scaling.
    """
    x = F.col("vector")
    # The comparison is false for nulls, infinities and values that are no numbers.
    usable = (F.size(x) == dimensions) & F.forall(x, lambda v: F.coalesce(F.abs(v) * scale < LARGEST, F.lit(False)))
    return (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.coalesce(usable, F.lit(False))).select("id", F.transform("vector", lambda v: F.floor(v * scale)).alias("vector")))


def first_centroids(rows: DataFrame, k: int, seed: int) -> list[list[int]]:
    """The ``k`` vectors whose ids hash lowest, all if there are fewer."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    return [list(r.vector) for r in rows.select(order.alias("hash"), "vector").orderBy("hash", "vector").limit(k).collect()]


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """(distance, cluster) of the centroid with the least squared distance, ties to the smaller number."""
    def distance(centroid: list[int]) -> Column:
        literal = F.expr("array(" + ", ".join(f"{c}L" for c in centroid) + ")")
        return F.aggregate(F.zip_with(vector, literal, lambda a, b: (a - b) * (a - b)), F.lit(0).cast("long"), lambda s, v: s + v)

    return F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)]))


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid_sha256) per usable vector.

    Each round assigns every vector to its nearest centroid and moves each
    centroid that has vectors to their mean, rounded down.  A last pass
    assigns once more.  Inertia is the sum of squared distances.  Rows with
    equal ids or vectors each count.  Null ids are allowed; vectors that
    ``integer_vectors`` leaves out have no row.
    """
    rows = materialize(integer_vectors(vectors, id_col, vector_col, dimensions, scale), "integer-vectors")
    centroids = first_centroids(rows, k, seed)
    if not centroids:
        return rows.selectExpr(f"id as `{id_col}`", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia", "'' as centroid_sha256")
    for _ in range(rounds):
        chosen = rows.select(nearest(F.col("vector"), centroids)["cluster"].alias("cluster"), "vector")
        sums = chosen.groupBy("cluster").agg(F.count(F.lit(1)), *[F.sum(F.col("vector")[i]) for i in range(dimensions)])
        for cluster, count, *totals in sums.collect():
            centroids[cluster] = [total // count for total in totals]
    found = materialize(rows.select("id", nearest(F.col("vector"), centroids).alias("best")).select("id", "best.*"), "assigned-vectors")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    per_cluster = found.sparkSession.createDataFrame([(i, inertia.get(i, 0), name) for i, name in enumerate(names)],
                                                     "cluster int, cluster_inertia long, centroid_sha256 string")
    return found.join(F.broadcast(per_cluster), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", F.lit(sum(inertia.values())).cast("long").alias("inertia"), "centroid_sha256")
