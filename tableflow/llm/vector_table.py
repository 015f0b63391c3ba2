"""Which vectors can be compared, and random directions to project them on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparable(embeddings: DataFrame) -> tuple[DataFrame, int]:
    """``(vec_id, embedding)`` of finite, non-zero vectors of the commonest dimension, and that dimension.

    Left out are vectors that are null, empty or zero or hold a null or
    non-finite component, and rows without an id. Each id comes once; if it
    has several vectors, the smallest one counts.
    """
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    rows = embeddings.where(f"vec_id is not null and {finite} and exists(embedding, x -> x <> 0)")
    size = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    dimension = size["size"] if size else 1
    rows = rows.where(F.size("embedding") == dimension).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return rows.select("vec_id", F.col("embedding").cast("array<double>")), dimension


def matrix(column: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors at length 1; large components don't overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def directions(dimension: int, count: int, seed: int) -> np.ndarray:
    """Random orthogonal directions, in groups if there are more than dimensions.

    They are scaled so that the projections of unit vectors have variance 1.
    """
    random, found = np.random.default_rng(seed), []
    while sum(x.shape[1] for x in found) < count:
        found.append(np.linalg.qr(random.standard_normal((dimension, dimension)))[0] * np.sqrt(dimension))
    return np.concatenate(found, axis=1)[:, :count]
