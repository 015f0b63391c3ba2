"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Vectors are sorted by the first of several random projections, and each is
compared with those in a window around it. A pair collides in a projection if
it differs there by less than the window. Only pairs with enough collisions
are verified; how many are enough follows from the recall asked for.
"""

from __future__ import annotations

from math import comb, erf, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableflow.llm.graph import connected_components, smallest_labels
from tableflow.llm.storage import stored
from tableflow.llm.vector_table import comparable, directions, matrix, unit

PROJECTIONS = 12
TILE = 4096


def deviation(cosine: float) -> float:
    """Standard deviation of the difference, in one projection, of unit vectors at a cosine."""
    return sqrt(2 * (1 - cosine))


def enough_collisions(cosine: float, window: float, projections: int, recall: float) -> int:
    """The largest count that a pair at ``cosine`` reaches with probability ``recall``."""
    hit = erf(window / deviation(cosine) / sqrt(2))
    reached = 0.0
    for count in range(projections, 0, -1):
        reached += comb(projections, count) * hit**count * (1 - hit) ** (projections - count)
        if reached >= recall:
            return count
    return 0


def colliding(a: np.ndarray, b: np.ndarray, window: float, enough: int) -> np.ndarray:
    """Which rows of ``a`` and ``b`` (projections by row) collide in enough projections."""
    count = np.zeros((len(a), len(b)), np.int8)
    for x, y in zip(a.T, b.T):
        count += np.abs(x[:, None] - y) <= window
    return count >= enough


def links_between(first: pa.Table, second: pa.Table | None, dimension: int, cosine: float, window: float, seed: int, enough: int) -> pa.Table:
    """Links between two tiles of vectors, or within the first if there is no second.

    Returns for each vector the number of its links and the smallest vector
    that it is connected with here.
    """
    rows = pa.concat_tables([first, second] if second else [first])
    order = np.argsort(rows["vec_id"].to_numpy(), kind="stable")
    ids, copies = rows["vec_id"].to_numpy()[order], rows["copies"].to_numpy()[order]
    points = unit(matrix(rows["embedding"], dimension))[order]
    projected = (points @ directions(dimension, PROJECTIONS, seed)).astype(np.float32)
    left, right = (np.nonzero(order < len(first))[0], np.nonzero(order >= len(first))[0]) if second else (np.arange(len(ids)),) * 2
    links, label, all_ = np.zeros(len(ids), np.int64), np.arange(len(ids)), np.arange(len(ids))
    for start in range(0, len(left), 512):
        part = left[start : start + 512]
        near = colliding(projected[part], projected[right], window, enough)
        if near.mean() > 0.05:
            a, b = np.nonzero(near & (points[part] @ points[right].T >= cosine))
        else:
            a, b = np.nonzero(near)
            close = np.einsum("ij,ij->i", points[part[a]], points[right[b]]) >= cosine
            a, b = a[close], b[close]
        a, b = part[a], right[b]
        a, b = a[a != b], b[a != b]
        links += np.bincount(a, weights=copies[b], minlength=len(ids)).astype(np.int64)
        if second:
            links += np.bincount(b, weights=copies[a], minlength=len(ids)).astype(np.int64)
        label = smallest_labels(np.r_[a, label], np.r_[b, all_], len(ids))
    return pa.table({"vec_id": ids, "links": links, "low": ids[label]})


def sorted_tiles(vectors: DataFrame, dimension: int, width: float, seed: int) -> DataFrame:
    """Each vector with its tile, and the range of tiles that its window reaches.

    Vectors are sorted into cells as wide as the window along the first
    projection, and large cells are dealt into tiles. The projection of unit
    vectors is bounded, so there are few cells and the driver can number them.
    """
    axis = directions(dimension, PROJECTIONS, seed)[:, 0]

    @F.pandas_udf("int")
    def cell(batch: pd.Series) -> pd.Series:
        return pd.Series(np.floor(unit(np.stack(batch)) @ axis / width).astype(np.int32)) if len(batch) else pd.Series([], dtype="int32")

    placed = stored(vectors.withColumn("cell", cell("embedding")), "vector-cells")
    tiles = {r.cell: -(-r["count"] // TILE) for r in placed.groupBy("cell").count().collect()}
    begin, ranges = 0, []
    for name in sorted(tiles):
        low = begin - tiles.get(name - 1, 0)
        ranges.append((name, begin, tiles[name], low, begin + tiles[name] + tiles.get(name + 1, 0) - 1))
        begin += tiles[name]
    numbered = vectors.sparkSession.createDataFrame(ranges, "cell int, begin long, tiles long, low long, high long")
    tile = F.col("begin") + F.pmod(F.xxhash64("vec_id"), F.col("tiles"))
    return placed.join(F.broadcast(numbered), "cell").select("vec_id", "copies", "embedding", tile.alias("tile"), "low", "high")


def near_duplicates(embeddings: DataFrame, *, cosine: float = 0.9, recall: float = 0.99, seed: int = 23) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``(vec_id, embedding)``.

    Vectors are linked if their cosine is at least ``cosine``; a pair right at
    it is found with a probability of about ``recall``, closer ones more
    surely. ``n_links`` counts the other vectors linked directly, and the
    component's id is its smallest ``vec_id``, whose row is ``kept``. Equal
    vectors are compared once and counted as often as they occur. Vectors
    that can't be compared (see ``comparable``) have no links.
    """
    vectors, dimension = comparable(embeddings)
    vectors = stored(vectors.withColumns({"h1": F.xxhash64("embedding"), "h2": F.xxhash64("embedding", F.lit(1))}), "vectors")
    same = stored(vectors.groupBy("h1", "h2").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vector-copies")
    single = vectors.join(same.select("node", "copies"), F.col("vec_id") == F.col("node")).select("vec_id", "copies", "embedding")
    window, width = deviation(cosine) * 2.24, deviation(cosine) * 2.81
    enough = enough_collisions(cosine, window, PROJECTIONS, recall)

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        low, high = key[0].as_py(), key[1].as_py()
        tile = group["tile"].to_numpy()
        first, second = group.filter(pa.array(tile == low)), group.filter(pa.array(tile == high)) if high > low else None
        return links_between(first, second, dimension, cosine, window, seed, enough)

    other = sorted_tiles(single, dimension, width, seed).withColumn("other", F.explode(F.sequence("low", "high")))
    pairs = other.select("vec_id", "copies", "embedding", "tile", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"))
    found = stored(pairs.groupBy("a", "b").applyInArrow(compare, "vec_id long, links long, low long"), "vector-links")
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("low").alias("b")))
    nodes = (
        same.join(found.groupBy(F.col("vec_id").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
        .join(components, "node", "left")
        .select("h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    linked = vectors.join(nodes, ["h1", "h2"]).select(F.col("vec_id").alias("id"), "n_links", "component_id")
    return embeddings.join(linked, F.col("vec_id") == F.col("id"), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").cast("long").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"),
    )
