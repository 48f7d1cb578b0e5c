"""Exact top-k search by inner product, with global score histograms.

Every query is scored against every vector, in blocks that multiply as
matrices.  A first pass counts each query's scores in wide bins, the next ones
refine the bin that holds the k-th score until it holds that single value.
The last pass returns the scores above it and as many ties as are due, by
smallest id.  A block passes on only bins that its own k best scores reach, so
what is shuffled doesn't grow with the scores computed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.session import materialize

#: Widths of the score bins, pass by pass; the last must be 1.
BIN_WIDTHS = (256, 16, 1)
#: Rows of a query block.
QUERY_BLOCK = 1024

_LOWEST = -(1 << 62)


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, vector): components as floor(scale * x).  Rows with a null id or vector, or a null or non-finite component, go."""
    return (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(F.col("id").isNotNull() & F.col("vector").isNotNull())
            .where(~F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))))
            .select("id", F.transform("vector", lambda v: F.floor(v * scale)).alias("vector")))


def _blocks(rows: DataFrame, names: list[str]) -> DataFrame:
    """One row per Arrow batch and vector length: the columns as arrays, vectors end to end."""
    def pack(batches):
        for batch in batches:
            vectors = batch.column(1)
            sizes = np.diff(vectors.offsets.to_numpy())
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                columns = [pa.array([own.column(0).to_numpy()]), pa.array([own.column(1).flatten().to_numpy()], pa.list_(pa.int64()))]
                columns += [pa.array([own.column(k).to_numpy()]) for k in range(2, own.num_columns)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(pack, ", ".join(f"{n} array<long>" for n in names))


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products; floating point is used only where it is exact."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, queries.shape[1])
    if most < 2 ** 53:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    return queries @ vectors.T


def _scored(queries: DataFrame, blocks: DataFrame, visit: Callable, schema: str) -> DataFrame:
    """Apply ``visit(scores, query ids, vector ids, low, high, due)`` to every pair of blocks."""
    names = [f.split()[0] for f in schema.split(", ")]
    asked = _blocks(queries.select("id", "vector", "low", "high", "due"), ["q_id", "q_vector", "low", "high", "due"])

    def score(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                q, qv, low, high, due, ids, values = (batch.column(i)[row].values.to_numpy() for i in range(7))
                if len(qv) * len(ids) != len(values) * len(q):
                    continue  # vectors of another length
                scores = _products(qv.reshape(len(q), -1), values.reshape(len(ids), -1))
                scores[q[:, None] == ids[None, :]] = _LOWEST  # a query doesn't find its own row
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in visit(scores, q, ids, low, high, due)], names)

    return asked.crossJoin(blocks).mapInArrow(score, schema)


def _kth_best(scores: np.ndarray, k: int) -> np.ndarray:
    if scores.shape[1] <= k:
        return np.full(len(scores), _LOWEST + 1)
    return np.maximum(np.partition(scores, -k, axis=1)[:, -k], _LOWEST + 1)


def top_k(vectors: DataFrame, is_query: str, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: int = 64) -> DataFrame:
    """(query_id, rank, id, score): each query's ``k`` best other rows, all if there are fewer.

    ``is_query`` is a condition on ``id``.  Scores are inner products of
    floor(scale * x); ties go to the smaller id.  Ids must be unique; vectors
    of different length aren't compared.
    """
    rows = materialize(quantised(vectors, id_col, vector_col, scale), "vectors")
    blocks = materialize(_blocks(rows, ["ids", "vectors"]), "vector-blocks")
    asked = rows.where(is_query)
    parts = max(1, -(-asked.count() // QUERY_BLOCK))
    # The k-th score lies in [low, high), and ``due`` of the k best are below high.
    asked = materialize(asked.repartition(parts, "id").withColumns(
        {"low": F.lit(_LOWEST + 1), "high": F.lit(-_LOWEST), "due": F.lit(k).cast("long")}), "vector-queries")
    for width in BIN_WIDTHS:
        def count(scores, q, ids, low, high, due, width=width):
            inside = (scores >= np.maximum(low, _kth_best(scores, k) // width * width)[:, None]) & (scores < high[:, None])
            row, column = np.nonzero(inside)
            both = np.stack([row, scores[row, column] // width], axis=1)
            found, n = np.unique(both, axis=0, return_counts=True)
            return q[found[:, 0]], found[:, 1], n

        bins = (_scored(asked, blocks, count, "id long, bin long, n long").groupBy("id", "bin").agg(F.sum("n").alias("n"))
                .join(asked.select("id", "due"), "id"))
        down = Window.partitionBy("id").orderBy(F.desc("bin"))
        above = F.col("reached") - F.col("n")
        # The bin where the count reaches what is due, or the lowest one if it never does.
        cut = (bins.withColumn("reached", F.sum("n").over(down)).where(above < F.col("due"))
               .groupBy("id").agg(F.min_by(F.struct("bin", (F.col("due") - above).alias("due")), "bin").alias("cut")))
        asked = materialize(asked.select("id", "vector").join(cut, "id").select(
            "id", "vector", (F.col("cut.bin") * width).alias("low"), ((F.col("cut.bin") + 1) * width).alias("high"),
            F.col("cut.due").alias("due")).repartition(parts, "id"), "vector-queries")

    def select(scores, q, ids, low, high, due):
        order = np.argsort(ids, kind="stable")
        scores, ids = scores[:, order], ids[order]
        ties = scores == low[:, None]
        row, column = np.nonzero((scores > low[:, None]) | (ties & (np.cumsum(ties, axis=1) <= due[:, None])))
        return q[row], ids[column], scores[row, column]

    best = _scored(asked, blocks, select, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
