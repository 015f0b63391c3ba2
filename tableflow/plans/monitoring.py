"""Reports to watch the daily refresh: stale catalogs, new genres, unreliable sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .catalog_analytics import with_tags
from .loading import file_facts, validated_records


def _utc_date(at: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(at) / F.lit(86_400_000_000)).cast("int"))


def catalog_freshness(lines: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Per drop date, whether a file landed after the catalog was last replaced.

    The last replacement is one row, so every drop date is joined with it.
    Without any, all dates are stale.
    """
    landed = file_facts(lines).groupBy("drop_date").agg(F.max("landed_at").alias("latest_landed_at"))
    last = refreshes.agg(F.max("replaced_at").alias("replaced_at"))
    stale = F.coalesce(F.col("latest_landed_at") > F.col("replaced_at"), F.lit(True))
    return landed.join(F.broadcast(last)).select("drop_date", "latest_landed_at", "replaced_at", stale.alias("is_stale"))


def genre_vocabulary_drift(songs: DataFrame, incoming: DataFrame) -> DataFrame:
    """Each genre tag's share of a day's received rows next to its share of the catalog."""
    received = incoming.select(_utc_date("received_at").alias("received_date"), "genre")
    per_day = received.groupBy("received_date").agg(F.count(F.lit(1)).alias("n_day"))
    tags = with_tags(received, "received_date").groupBy("received_date", "tag").agg(F.count(F.lit(1)).alias("n_rows"))
    catalog = with_tags(songs).groupBy("tag").agg(F.count(F.lit(1)).alias("n_catalog"))
    total = songs.agg(F.count(F.lit(1)).alias("n_songs"))
    return (
        tags.join(per_day, "received_date")
        .join(catalog, "tag", "left")
        .join(F.broadcast(total))
        .select(
            "received_date",
            "tag",
            "n_rows",
            (F.col("n_rows") / F.col("n_day")).alias("received_share"),
            F.coalesce(F.try_divide("n_catalog", "n_songs"), F.lit(0.0)).alias("catalog_share"),
        )
    )


def staging_retries(status: DataFrame) -> DataFrame:
    """Per staging request, the failed attempts before its first success, and when that was."""
    attempt = F.struct("attempted_at", "attempt_id")
    first = status.where("status = 'ok'").groupBy("request_id").agg(F.min(attempt).alias("first_ok"))
    counted = (F.col("status") == "failed") & (F.col("first_ok").isNull() | (attempt < F.col("first_ok")))
    return (
        status.join(first, "request_id", "left")
        .groupBy("request_id")
        .agg(F.count(F.when(counted, 1)).alias("n_failed"), F.max("first_ok.attempted_at").alias("succeeded_at"))
    )


def first_refresh_after(files: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Add ``published_at`` to files: when the first refresh that started after ``landed_at`` replaced the catalog.

    Runs overtake each other, so the earliest replacement of all later runs
    counts. Files are lined up with the runs of their own day; what the days
    after it give is one value a day.
    """
    replaced = refreshes.where("replaced_at is not null").select(F.lit(None).cast("string").alias("file_name"), F.col("started_at").alias("at"), "replaced_at")
    both = replaced.unionByName(files.select("file_name", F.col("landed_at").alias("at"), F.lit(None).cast("timestamp").alias("replaced_at")))
    dated = both.select("*", _utc_date("at").alias("day"), F.unix_micros("at").alias("micros"))
    later_days = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy("day").agg(F.min("replaced_at").alias("first")).select("day", F.min("first").over(later_days).alias("later"))
    later_that_day = Window.partitionBy("day").orderBy(F.desc("micros")).rangeBetween(Window.unboundedPreceding, -1)
    lined_up = dated.withColumn("same_day", F.min("replaced_at").over(later_that_day)).where("file_name is not null")
    return lined_up.join(days, "day").select("file_name", F.col("at").alias("landed_at"), F.least("same_day", "later").alias("published_at"))


def trace_exports(manifest: DataFrame, attempts: DataFrame, lines: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Per export file: first requested, first staged, landed, its valid records and first published.

    Steps that a file has not reached are null. Each stands by itself, as
    files also land without a request or a successful attempt.
    """
    staged = attempts.where("status = 'ok'").groupBy("request_id").agg(F.min("attempted_at").alias("staged_at"))
    requested = (
        manifest.join(staged, "request_id", "left")
        .groupBy("file_name")
        .agg(F.min("requested_at").alias("requested_at"), F.min("staged_at").alias("staged_at"))
    )
    landed = first_refresh_after(lines.groupBy("file_name").agg(F.max("landed_at").alias("landed_at")), refreshes)
    valid = validated_records(lines).where("reason is null").groupBy("file_name").agg(F.count("*").alias("n_valid"))
    found = landed.join(valid, "file_name", "left").fillna(0, "n_valid")
    return requested.join(found, "file_name", "full").select("file_name", "requested_at", "staged_at", "landed_at", "n_valid", "published_at")
