"""Repair of quarantined records whose values are only written in another way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import lookup_join
from ..schema import SONG_COLUMNS
from ..sources import export_files as ef
from ..sources import tables
from . import loading

CATALOG, QUARANTINE = "validated_catalog", "quarantine"

_MINUTES = r"^([0-9]+):([0-5][0-9])$"
_TEMPO = r"^([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))[ \t]*[Bb][Pp][Mm]$"


def milliseconds(text: Column) -> Column:
    """A length written ``m:ss`` as the text of its milliseconds; null if it is beyond any number."""
    minutes = F.regexp_extract(text, _MINUTES, 1).try_cast("bigint")
    seconds = F.regexp_extract(text, _MINUTES, 2).try_cast("bigint")
    return F.try_add(F.try_multiply(minutes, F.lit(60_000)), seconds * 1000).cast("string")


def repaired_records(rejected: DataFrame, lines: DataFrame) -> DataFrame:
    """The rejected records of which every bad value can be rewritten, as catalog rows.

    Lengths written ``m:ss`` become milliseconds, and tempos lose their unit.
    ``lines`` are the landed lines, of which only the headers are read.
    """
    headers = ef.clean_lines(lines.where("line_no = 1")).select("file_name", "line_no", F.col("text").alias("first_line"))
    bad = rejected.where("reason = 'bad_value'").select("file_name", F.lit(None).cast("timestamp").alias("landed_at"), F.col("line_no").alias("record_line"), "text")
    raw = ef.raw_values(bad, headers, F.lit(True), F.lit(False))
    length, tempo = (f"_raw_{SONG_COLUMNS.index(c)}" for c in ("duration_ms", "tempo"))
    rewritten = raw.withColumns({
        length: F.when(F.col(length).rlike(_MINUTES), milliseconds(F.col(length))).otherwise(F.col(length)),
        tempo: F.when(F.col(tempo).rlike(_TEMPO), F.regexp_extract(tempo, _TEMPO, 1)).otherwise(F.col(tempo)),
    })
    # A length too great for a number is null by now, which would pass as missing.
    whole = F.col(length).isNotNull() | raw[length].isNull()
    typed = ef.computed_once(ef.typed_values(rewritten.where(whole)))
    for i in range(len(SONG_COLUMNS)):
        typed = typed.where(F.col(f"_ok_{i}"))
    return typed.select("file_name", F.col("record_line").cast("int").alias("line_no"), *SONG_COLUMNS)


def load_release(lines: DataFrame, folder: str, name: str) -> dict[str, DataFrame]:
    """Load the landed files and publish catalog and quarantine as one release."""
    loading.write_validated(lines, f"{folder}/records")
    for part in ("false", "true"):  # a part without records has no folder yet
        lines.sparkSession.createDataFrame([], "file_name string").write.mode("append").parquet(f"{folder}/records/rejected={part}")
    parts = {CATALOG: [f"{folder}/records/rejected=false"], QUARANTINE: [f"{folder}/records/rejected=true"]}
    return tables.release(lines.sparkSession, name, parts, loading.validated_schemas(CATALOG, QUARANTINE))


def repair_quarantine(spark: SparkSession, lines: DataFrame, folder: str, name: str) -> DataFrame:
    """Move repairable records of the release ``name`` from its quarantine to its catalog.

    The repaired rows are written as a part of their own and the quarantine
    without them anew; the catalog's other files stay as they are. Both tables
    change with the one record that publishes them, so a record is always in
    exactly one, and a rerun, also after a stop before that record, repeats
    nothing. Returns the records that this run repaired.
    """
    now, parts = tables.open_release(spark, name), tables.released(spark, name)
    repaired_records(now[QUARANTINE], lines).write.parquet(f"{folder}/repaired")
    repaired = spark.read.parquet(f"{folder}/repaired")
    keys = ["file_name", "line_no"]
    lookup_join(now[QUARANTINE], repaired.select(*keys), keys, "left_anti").write.parquet(f"{folder}/quarantine")
    if not repaired.isEmpty():
        changed = {CATALOG: [*parts[CATALOG], f"{folder}/repaired"], QUARANTINE: [f"{folder}/quarantine"]}
        tables.release(spark, name, changed, {t: now[t].schema for t in changed})
    return repaired
