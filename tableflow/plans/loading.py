"""Loading landed export files into the catalog, and checks on those files.

``load_catalog`` is the full refresh: parse every record leniently, add row
ids and replace the catalog table. ``load_catalog_validated`` applies the
declared schema strictly and quarantines what does not fit. The file checks
(headers, lateness, redeliveries) read the same lines.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.joins import lookup_join
from ..operators.relational import add_row_id
from ..session import cut_lineage
from ..schema import SONG_COLUMNS, SONG_SCHEMA
from ..sources import export_files as ef
from ..sources import tables

log = logging.getLogger(__name__)


def records_of(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The records of the landed lines, and the lines that mark headers and record boundaries."""
    cleaned = ef.clean_lines(lines)
    marked = ef.marked_lines(cleaned)
    return ef.split_records(cleaned, marked), marked


def parsed_catalog(lines: DataFrame) -> DataFrame:
    """Every record of the landed files as typed catalog columns (lenient)."""
    return ef.parse_lenient(*records_of(lines)).select(*SONG_COLUMNS)


def load_catalog(lines: DataFrame, table: str, path: str, fmt: str = "parquet") -> tuple[DataFrame, int]:
    """Full refresh of the catalog table from the landed lines.

    The old table is dropped, every record is written with a unique ``id``,
    and the stored table is returned with the number of rows written, which
    is counted during the write rather than by a second pass.
    """
    n_rows = write_catalog(lines, path, fmt)
    log.info("catalog table %s replaced: %d rows", table, n_rows)
    return tables.point_table(lines.sparkSession, table, path, fmt), n_rows


def write_catalog(lines: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Write every record of the landed lines with a unique ``id``; return how many there are."""
    written = Observation("catalog_load")
    rows = add_row_id(parsed_catalog(lines)).observe(written, F.count(F.lit(1)).alias("n_rows"))
    rows.write.format(fmt).mode("overwrite").save(path)
    return int(written.get["n_rows"])


def validated_records(lines: DataFrame) -> DataFrame:
    """Every record with its typed values and rejection reason (null if valid)."""
    return ef.parse_validated(*records_of(lines))


def load_catalog_validated(
    lines: DataFrame, table: str, quarantine_table: str, folder: str
) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Load well-formed records into ``table``; send the rest to ``quarantine_table``.

    Records are parsed and written once, to a part of ``folder`` for each of
    the two tables. Returns both stored tables
    and the counts of valid and rejected records.
    """
    spark = lines.sparkSession
    stats = write_validated(lines, f"{folder}/records")
    schemas = validated_schemas(table, quarantine_table)
    catalog = tables.point_table(spark, table, f"{folder}/records/rejected=false", schema=schemas[table])
    quarantine = tables.point_table(spark, quarantine_table, f"{folder}/records/rejected=true", schema=schemas[quarantine_table])
    log.info("catalog table %s: %d valid records; %d quarantined in %s",
             table, stats["n_valid"], stats["n_rejected"], quarantine_table)
    return catalog, quarantine, stats


def validated_schemas(table: str, quarantine_table: str) -> dict[str, T.StructType]:
    """Columns of the valid and the rejected records."""
    place = [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    rejected = [T.StructField("reason", T.StringType()), T.StructField("text", T.StringType())]
    return {table: T.StructType([*place, *SONG_SCHEMA]), quarantine_table: T.StructType([*place, *rejected])}


def write_validated(lines: DataFrame, path: str) -> dict[str, int]:
    """Write every record once, parted by ``rejected``; return the counts of both parts."""
    counted = Observation("validated_load")
    checked = validated_records(lines).observe(
        counted,
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_valid"),
        F.count(F.col("reason")).alias("n_rejected"),
    )
    rejected = F.col("reason").isNotNull()
    parts = checked.drop("landed_at").withColumns({"text": F.when(rejected, F.col("text")), "rejected": rejected})
    parts.write.mode("overwrite").partitionBy("rejected").parquet(path)
    return {k: int(v) for k, v in counted.get.items()}


def quarantine_records(lines: DataFrame) -> DataFrame:
    """Rejected records with their location, reason and text as read."""
    return (
        validated_records(lines)
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "reason", "text")
    )


def quarantine_summary(lines: DataFrame) -> DataFrame:
    """Rejected records per file and reason, with the first rejected line."""
    return (
        quarantine_records(lines)
        .groupBy("file_name", "reason")
        .agg(F.count(F.lit(1)).alias("n_records"), F.min("line_no").alias("first_line_no"))
    )


def late_files(lines: DataFrame, close_after_days: int = 7) -> DataFrame:
    """Files that landed more than ``close_after_days`` days after their drop date."""
    return (
        file_facts(lines)
        .where(F.col("days_late") > close_after_days)
        .select("file_name", "drop_date", "landed_at", "days_late")
    )


def _utc_date(ts):
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def drop_date(file_name: Column) -> Column:
    """The date in a file's folder name; null without a valid one."""
    return F.try_to_date(F.regexp_extract(file_name, r"drop_date=(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def file_facts(lines: DataFrame) -> DataFrame:
    """Per file: drop date from its folder name, landing time, days late, lines."""
    per_file = lines.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("n_lines")
    )
    return per_file.select(
        "file_name", drop_date(F.col("file_name")).alias("drop_date"), "landed_at", "n_lines"
    ).withColumn("days_late", F.date_diff(_utc_date(F.col("landed_at")), F.col("drop_date")).cast("int"))


def header_status(marked: DataFrame) -> DataFrame:
    """Per file: ``ok``, ``reordered``, ``extra_columns`` or ``missing``."""
    names = ef.header_names(F.col("first_line"))
    expected = F.array(*[F.lit(c) for c in SONG_COLUMNS])
    has_all = ef.has_all(names, SONG_COLUMNS)
    status = (
        F.when(names == expected, F.lit("ok"))
        .when(has_all & (F.size(names) == len(SONG_COLUMNS)), F.lit("reordered"))
        .when(has_all, F.lit("extra_columns"))
        .otherwise(F.lit("missing"))
    )
    return marked.where("line_no = 1").select("file_name", status.alias("header_status"))


def validate_drop_files(lines: DataFrame) -> DataFrame:
    """Per landed file: header check, line and record counts, and lateness."""
    records, marked = records_of(lines)
    outcome = (
        ef.parse_validated(records, marked)
        .groupBy("file_name")
        .agg(
            F.count(F.when(F.col("reason").isNull(), 1)).alias("n_valid"),
            F.count(F.col("reason")).alias("n_rejected"),
        )
    )
    facts = file_facts(lines)
    headers = header_status(marked)
    return (
        facts.join(headers, "file_name", "left")
        .join(outcome, "file_name", "left")
        .select(
            "file_name",
            "drop_date",
            "landed_at",
            "days_late",
            F.coalesce("header_status", F.lit("missing")).alias("header_status"),
            "n_lines",
            F.coalesce("n_valid", F.lit(0)).cast("bigint").alias("n_valid"),
            F.coalesce("n_rejected", F.lit(0)).cast("bigint").alias("n_rejected"),
        )
    )


def drop_arrival_lateness(lines: DataFrame) -> DataFrame:
    """Per export drop date: files, lines, late files and the greatest lateness."""
    return file_facts(lines).groupBy("drop_date").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_lines").alias("n_lines"),
        F.count(F.when(F.col("days_late") >= 1, 1)).alias("n_late_files"),
        F.max("days_late").alias("max_days_late"),
    )


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: line count, landing time and two independent content hashes.

    Each hash sums a per-line hash of (line_no, text), so files with equal
    fingerprints have, with overwhelming probability, the same lines in the
    same order; the sums are exact decimals and cannot overflow.
    """
    h1 = F.xxhash64("line_no", "text").cast("decimal(20,0)")
    h2 = F.xxhash64(F.lit("salt"), "text", "line_no").cast("decimal(20,0)")
    return lines.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(h1).alias("h1"),
        F.sum(h2).alias("h2"),
    )


def duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """Files whose lines repeat an earlier-landed file exactly.

    Files are grouped by fingerprint; the original of a group is the earliest
    landed (ties by name). Each candidate is then compared line by line with
    its original only: the per-file candidate table is small and checked
    before it is broadcast, so only the lines of candidate copies and their
    originals are shuffled for the comparison.
    """
    prints = file_fingerprints(lines)
    order = Window.partitionBy("n_lines", "h1", "h2").orderBy("landed_at", "file_name")
    candidates = cut_lineage(
        prints.select(
            "file_name",
            "n_lines",
            F.first("file_name").over(order).alias("original_file_name"),
        ).where(F.col("file_name") != F.col("original_file_name"))
    )
    text = lines.select("file_name", "line_no", "text")
    copy_lines = lookup_join(text, candidates.select("file_name", "original_file_name"), "file_name")
    originals = candidates.select(F.col("original_file_name").alias("file_name")).distinct()
    original_lines = lookup_join(text, originals, "file_name", "left_semi").select(
        F.col("file_name").alias("original_file_name"), "line_no", F.col("text").alias("original_text")
    )
    matched = (
        copy_lines.join(original_lines, ["original_file_name", "line_no"])
        .where(F.col("text") == F.col("original_text"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("n_matched"))
    )
    return (
        candidates.join(matched, "file_name")
        .where(F.col("n_matched") == F.col("n_lines"))
        .select("file_name", "original_file_name", "n_lines")
    )
