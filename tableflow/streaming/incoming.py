"""Encode received rows with the saved genre vocabulary as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..plans.features import FittedVocabulary, encode_incoming
from ..schema import SONG_SCHEMA
from .drops import FILE_AGE

INCOMING_SCHEMA = T.StructType([*SONG_SCHEMA.fields, T.StructField("received_at", T.TimestampType())])


def start_incoming_encoder(
    spark: SparkSession,
    incoming_dir: str,
    fit: FittedVocabulary,
    output_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream Parquet files of received rows through the saved vocabulary.

    The vocabulary is loaded once when the query starts and is never refitted.
    Rows are encoded whatever their ``received_at``, late or out of order. The
    file sink and the checkpoint together write every row exactly once, also
    across restarts.
    """
    rows = (
        spark.readStream.schema(INCOMING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", FILE_AGE)
        .parquet(incoming_dir)
    )
    encoded = encode_incoming(fit, rows)
    writer = (
        encoded.writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def encoded_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Rows the encoder has committed so far."""
    return spark.read.parquet(output_dir)
