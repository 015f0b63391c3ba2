"""Would a popularity model have predicted the releases of later years?

Each year is scored by a linear model of all earlier years. The sums that a
model is solved from are made once for each year and added up, so the rows are
not read again for every year. Squared coefficients are added to the errors,
which keeps the effect of a genre with few songs small.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import lookup_join
from .popularity import NUMBERS, matrix, model_rows, products

SIZE = len(NUMBERS) + 2  # 1 for the intercept, the numbers, and the popularity itself


def backtest_popularity(songs: DataFrame, folder: str) -> DataFrame:
    """``(year, n_rows, model_error, mean_error)`` for each year with earlier ones.

    Both errors are root mean squares over the year's rows with a popularity:
    that of the model, and that of predicting the mean of the earlier years.
    The driver gets the sums of each year, whatever the number of songs and
    genres. Sums of genres are kept in ``folder``.
    """
    spark = songs.sparkSession
    rows = model_rows(songs.where("year is not null and popularity is not null"), F.col("year"), F.col("popularity").cast("double").alias("y"))
    numbers = [F.col(f"x{i}") for i in range(len(NUMBERS))]
    # Values are taken from the means of the first year, which is never scored: later rows can't reach an earlier model.
    first = rows.groupBy("year").agg(*[F.avg(c) for c in numbers], F.avg("y")).orderBy("year").first()
    middle = list(first)[1:] if first else [0.0] * (SIZE - 1)
    z = [F.lit(1.0), *[c - F.lit(m) for c, m in zip([*numbers, F.col("y")], middle)]]

    rows.where("label is not null").groupBy("label", "year").agg(*[F.sum(c).alias(f"t{i}") for i, c in enumerate(z)]).write.parquet(f"{folder}/genres")
    earlier = Window.partitionBy("label").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    before = [F.coalesce(F.sum(f"t{i}").over(earlier), F.lit(0.0)).alias(f"b{i}") for i in range(SIZE)]
    genres = spark.read.parquet(f"{folder}/genres").select("*", *before)

    # A genre's own coefficient is worked out of the equations; what that takes off changes with each year that has its songs.
    old = [F.col(f"b{i}") / F.sqrt(F.col("b0") + 1) for i in range(SIZE)]
    new = [(F.col(f"b{i}") + F.col(f"t{i}")) / F.sqrt(F.col("b0") + F.col("t0") + 1) for i in range(SIZE)]
    taken_off = {r["year"]: matrix(r, "n", SIZE) - matrix(r, "o", SIZE) for r in genres.groupBy("year").agg(*products(new, "n"), *products(old, "o")).collect()}
    added = {r["year"]: matrix(r, "a", SIZE) for r in rows.groupBy("year").agg(*products(z, "a")).collect()}

    models, total, within = [], np.zeros((SIZE, SIZE)), np.zeros((SIZE, SIZE))
    for year in sorted(added):
        if total[0, 0]:
            models.append((year, float(total[0, -1] / total[0, 0]), *solve(within)))
        total += added[year]
        within += added[year] - taken_off.get(year, 0.0)
    weights = [F.col(f"w{i}") for i in range(SIZE - 1)]
    solved = spark.createDataFrame(models, "year int, mean double, " + ", ".join(f"w{i} double" for i in range(SIZE - 1)))

    left = F.col(f"b{SIZE - 1}")
    for i, weight in enumerate(weights):
        left = left - F.col(f"b{i}") * weight
    effects = lookup_join(genres, solved, "year").select("label", "year", (left / (F.col("b0") + 1)).alias("effect"))
    scored = lookup_join(lookup_join(rows, solved, "year"), effects, ["label", "year"], "left")
    missed = z[-1] - F.coalesce("effect", F.lit(0.0))
    for value, weight in zip(z, weights):
        missed = missed - value * weight
    error = lambda c: F.sqrt(F.avg(c * c))
    return scored.groupBy("year").agg(F.count("*").alias("n_rows"), error(missed).alias("model_error"), error(z[-1] - F.col("mean")).alias("mean_error"))


def solve(sums: np.ndarray) -> list[float]:
    """Intercept and weights with the least squared error plus squared weights; ``sums`` are products of the columns."""
    left = sums[:-1, :-1] + np.diag([0.0, *[1.0] * (SIZE - 2)])
    scale = 1 / np.sqrt(np.diag(left))
    return [float(w) for w in scale * np.linalg.solve(left * np.outer(scale, scale), sums[:-1, -1] * scale)]
