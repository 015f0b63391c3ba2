"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tableflow.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    The copy survives lost executors, cuts the lineage and is read by column.
    The files stay until the owner of the shared folder clears it.
    """
    path = f"{run_dir(df.sparkSession, name)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
