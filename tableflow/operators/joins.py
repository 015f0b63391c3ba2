"""Joins against derived lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from ..session import run_dir


def lookup_join(big: DataFrame, lookup: DataFrame, on: str | Sequence[str] | Column, how: str = "inner") -> DataFrame:
    """Join ``big`` with a derived ``lookup`` table that is computed once.

    The lookup is stored in the shared folder, so its size in bytes is known
    when the join is planned: below ``spark.sql.autoBroadcastJoinThreshold``
    it is broadcast and ``big`` stays in place, beyond it both sides are
    shuffled and adaptive execution splits skewed keys.
    """
    path = f"{run_dir(big.sparkSession, 'lookup')}/data"
    lookup.write.parquet(path)
    return big.join(big.sparkSession.read.schema(lookup.schema).parquet(path), on, how)
