"""Frequency-ranked category vocabularies and one-hot encoding.

A vocabulary ranks the distinct non-null, non-empty labels of a column by
row count, most frequent first, ties by ascending code-point order of the
label, giving indices ``0 .. K-1``; null, empty and unseen values get ``K``
(the same indices as MLlib's ``StringIndexer`` with ``frequencyDesc`` order
and ``handleInvalid="keep"``).

Fitting and applying stay distributed, so a vocabulary may be as large as
the data makes it (millions of artists): labels are counted by one partial
aggregation for all columns, ranked by a range-partitioned sort with a
per-partition prefix count, stored as a table, and applied by a join that is
broadcast only when the vocabulary's row count allows. Only the sizes ``K``
reach the driver. One-hot vectors come from MLlib's ``OneHotEncoder``
(``dropLast``), which reads the category count from column metadata: width
``K``, with index ``K`` as the all-zero vector.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, OneHotEncoderModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def as_label(col: Column) -> Column:
    """The label of a value: the empty string counts as missing."""
    return F.when(col != F.lit(""), col)


def label_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, label, n)``: rows per distinct label of every column."""
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), as_label(F.col(c)).alias("label")) for c in columns])
        ).alias("p")
    ).where(F.col("p.label").isNotNull())
    return pairs.groupBy(F.col("p.column").alias("column"), F.col("p.label").alias("label")).agg(
        F.count(F.lit(1)).alias("n")
    )


def rank_labels(counts: DataFrame) -> DataFrame:
    """Add ``idx``: each label's 0-based rank within its column.

    The counts are range-partitioned and sorted by (column, n descending,
    label), so every partition holds a contiguous run of the order. A label's
    rank is its position in its partition plus the number of labels of the
    same column in earlier partitions, read from a per-partition table that
    has one row per partition and column. No task sorts more than its own
    range, however many labels a column has.
    """
    order = [F.col("column"), F.col("n").desc(), F.col("label")]
    placed = cut_lineage(
        counts.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("column", "label", "n", F.spark_partition_id().alias("pid"), F.monotonically_increasing_id().alias("pos"))
    )
    parts = placed.groupBy("column", "pid").agg(F.count(F.lit(1)).alias("c"), F.min("pos").alias("first"))
    before = Window.partitionBy("column").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "column", "pid", "first", F.coalesce(F.sum("c").over(before), F.lit(0)).alias("offset")
    )
    # One row per (partition, column): bounded by the partition count, so it is broadcast.
    ranked = placed.join(F.broadcast(offsets), ["column", "pid"])
    return ranked.select(
        "column", "label", "n", (F.col("offset") + F.col("pos") - F.col("first")).cast("double").alias("idx")
    )


def vocabulary_sizes(ranked: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """``K`` per column; raises for a column without labels."""
    sizes = {r["column"]: int(r["k"]) for r in ranked.groupBy("column").agg(F.count(F.lit(1)).alias("k")).collect()}
    empty = [c for c in columns if not sizes.get(c)]
    if empty:
        raise ValueError(f"no labels to fit for column(s) {empty}")
    return {c: sizes[c] for c in columns}


def index_with(
    df: DataFrame,
    vocabulary: DataFrame,
    widths: dict[str, int],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``<c>_index`` for each column from a ranked vocabulary table.

    Spark broadcasts a vocabulary whose size in bytes allows it; a larger one
    is joined by a shuffle, where adaptive execution splits a hot label. The index column carries the
    category count in its metadata (``K + 1`` with the unknown slot), so an
    MLlib encoder can read it without scanning.
    """
    out = df
    for c in columns:
        k = widths[c]
        key = f"_{c}_label"
        lookup = vocabulary.where(F.col("column") == c).select(
            F.col("label").alias(key), F.col("idx").alias(f"_{c}_idx")
        )
        joined = out.withColumn(key, as_label(F.col(c))).join(lookup, key, "left")
        index = F.coalesce(F.col(f"_{c}_idx"), F.lit(float(k))).alias(
            f"{c}_index", metadata={"ml_attr": {"type": "nominal", "num_vals": k + 1, "name": f"{c}_index"}}
        )
        out = joined.select(*out.columns, index)
    return out


def one_hot_encoder(df: DataFrame, columns: Sequence[str]) -> OneHotEncoderModel:
    """An MLlib one-hot encoder for ``<c>_index`` columns produced by :func:`index_with`.

    Fitting reads the category counts from the column metadata; no rows are
    scanned.
    """
    encoder = OneHotEncoder(
        inputCols=[f"{c}_index" for c in columns],
        outputCols=[f"{c}_encoded" for c in columns],
    )
    return encoder.fit(df.limit(0))


def hot_position(index: Column, width: int) -> Column:
    """1-based position of the one-hot entry; 0 for the all-zero vector."""
    return F.when(index < F.lit(float(width)), index.cast("bigint") + 1).otherwise(F.lit(0)).cast("bigint")
