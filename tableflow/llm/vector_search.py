"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along several Hilbert
curves, each with directions and a shift of its own. Each order is
range-partitioned into blocks. A query is compared with the blocks around its
place on each curve, and the best of all curves are ranked by inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tableflow.llm.storage import stored
from tableflow.llm.vector_table import comparable, directions, matrix, unit

AXES, AXIS_BITS = 8, 7
FOUND = "query_id long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of grid cells, one axis in each column, ``bits`` bits an axis."""
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        high, low = 1 << bit, (1 << bit) - 1
        for axis in x:
            inside = (axis & high) > 0
            swap = np.where(inside, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(inside, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << bit), (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> bit & 1)
    return key


def curve_order(vectors: DataFrame, dimension: int, curves: int, partitions: int, block_rows: int, seed: int) -> DataFrame:
    """``(block, curve, vec_id, embedding)``: all vectors once on each curve, in blocks along it.

    The curves are range-partitioned one after the other. A block takes the
    partitions that begin within the same ``block_rows`` rows, so its size
    doesn't depend on how many partitions there are.
    """
    axes = [directions(dimension, AXES, seed + c) for c in range(curves)]
    shifts = np.random.default_rng(seed).uniform(-0.5, 0.5, (curves, AXES))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = unit(matrix(batch.column(1), dimension))
            for curve in range(curves):
                # Projections have variance 1; the grid covers four deviations and the shift.
                scaled = (points @ axes[curve] + shifts[curve] + 4.5) / 9
                keys = hilbert_keys((scaled * (1 << AXIS_BITS)).clip(0, (1 << AXIS_BITS) - 1), AXIS_BITS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), curve, np.int32)), pa.array(keys), batch.column(0), batch.column(1)], names=["curve", "key", "vec_id", "embedding"]
                )

    keyed = vectors.mapInArrow(place, "curve int, key long, vec_id long, embedding array<double>")
    ordered = keyed.repartitionByRange(partitions, "curve", "key", F.xxhash64("vec_id"))
    ordered = stored(ordered.select(F.spark_partition_id().alias("range"), "curve", "vec_id", "embedding"), "curve-ranges")
    begin = F.sum("rows").over(W.orderBy("range")) - F.col("rows")
    blocks = ordered.groupBy("range").agg(F.count("*").alias("rows")).select("range", F.floor(begin / block_rows).cast("int").alias("block"))
    return ordered.join(blocks, "range").select("block", "curve", "vec_id", "embedding")


def best(ids: np.ndarray, rows: np.ndarray, scores: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` highest scores of each query; ties go to the smaller id."""
    if scores.shape[1] > k:
        query, row = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, -k, None])
    else:
        query, row = np.divmod(np.arange(scores.size), max(1, scores.shape[1]))
    order = np.lexsort((rows[row], -scores[query, row], query))
    query, row = query[order], row[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    keep = (rank < k) & np.isfinite(scores[query, row])
    query, row = query[keep], row[keep]
    return pa.RecordBatch.from_pydict({"query_id": ids[query], "vec_id": rows[row], "score": scores[query, row]})


def products(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Inner products; a vector is no candidate for itself."""
    scores = queries @ vectors.T
    scores[query_ids[:, None] == ids] = -np.inf
    return scores


def merged(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of what blocks and curves found for each query, ranked from 1."""
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def exact_neighbours(queries: DataFrame, vectors: DataFrame, dimension: int, k: int) -> DataFrame:
    """Nearest neighbours of a few hundred queries at most, by comparing them with every vector."""
    rows = queries.toArrow()
    ids, points = rows["vec_id"].to_numpy(), matrix(rows["embedding"], dimension)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and len(ids):
                found = batch.column(0).to_numpy()
                yield best(ids, found, products(points, ids, matrix(batch.column(1), dimension), found), k)

    return merged(vectors.mapInArrow(compare, FOUND), k)


def calibrated_reach(placed: DataFrame, vectors: DataFrame, dimension: int, k: int, recall: float, sample: int) -> int:
    """How many blocks around a query hold ``recall`` of the true neighbours of a sample of queries."""
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample)
    truth = exact_neighbours(chosen, vectors, dimension, k).select("query_id", "vec_id")
    places = placed.select("vec_id", "curve", "block")
    apart = (
        truth.join(places, "vec_id")
        .join(places.select(F.col("vec_id").alias("query_id"), "curve", F.col("block").alias("query_block")), ["query_id", "curve"])
        .groupBy("query_id", "vec_id")
        .agg(F.min(F.abs(F.col("block") - F.col("query_block"))).alias("apart"))
    )
    return ceil(apart.agg(F.percentile("apart", F.lit(recall))).first()[0] or 0)


def nearest(
    embeddings: DataFrame, is_query: str, *, k: int = 20, curves: int = 3, block_rows: int = 8192, recall: float = 0.96, sample: int = 200, seed: int = 11
) -> DataFrame:
    """The ``k`` nearest vectors found for each query, as ``(query_id, rank, vec_id, score)``.

    ``is_query`` is a condition on ``vec_id``; candidates are all other
    vectors, nearest means the largest inner product, and ties go to the
    smaller id. Vectors that can't be compared take no part (see
    ``comparable``). The reach along the curves is calibrated: for a sample
    of ``sample`` vectors, ``recall`` of the true neighbours lie within it. Where
    vectors have little order, that reach is most of each curve.
    """
    vectors, dimension = comparable(embeddings)
    vectors = stored(vectors, "vectors")
    partitions = curves * max(1, -(-vectors.count() // block_rows))
    placed = stored(curve_order(vectors, dimension, curves, partitions, block_rows, seed), "curves")
    reach = calibrated_reach(placed, vectors, dimension, k, recall, sample)
    tiles = max(1, -(-vectors.where(is_query).count() // block_rows))
    window = F.sequence(F.col("block") - reach, F.col("block") + reach)
    tile = F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).cast("int")
    queries = placed.where(is_query).select(F.explode(window).alias("block"), "curve", tile.alias("tile"), "vec_id", "embedding")
    rows = placed.select("block", "curve", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile"), "vec_id", "embedding")

    def compare(asked: pa.Table, there: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(there):
            ids, rows_ = asked["vec_id"].to_numpy(), there["vec_id"].to_numpy()
            points, vectors_ = matrix(asked["embedding"], dimension), matrix(there["embedding"], dimension)
            for start in range(0, len(ids), 256):
                part = slice(start, start + 256)
                found.append(best(ids[part], rows_, products(points[part], ids[part], vectors_, rows_), k))
        return pa.Table.from_batches(found, schema=pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    by = ["block", "curve", "tile"]
    return merged(queries.groupBy(*by).cogroup(rows.groupBy(*by)).applyInArrow(compare, FOUND), k)
