"""Tables whose rows lie in one part of a file are worked on by all cores."""

import pytest
from pyspark.sql import functions as F

from tableflow.plans import features, imputation
from tableflow.schema import SONG_COLUMNS, SONG_SCHEMA
from tableflow.session import spread
from tableflow.sources import export_files

SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"


def rows_by_task(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id().alias("task")).count().collect()]


@pytest.fixture
def one_row_group(spark, tmp_path):
    """Store rows as one row group of a file that is read in many splits."""
    usual = {key: spark.conf.get(key) for key in (SPLIT_BYTES, "spark.sql.files.openCostInBytes")}

    def store(df):
        df.coalesce(1).write.parquet(str(tmp_path / "table"))
        for key in usual:
            spark.conf.set(key, "4096")
        stored = spark.read.parquet(str(tmp_path / "table"))
        assert stored.rdd.getNumPartitions() > 8 and len(rows_by_task(stored)) == 1
        return stored

    yield store
    for key, value in usual.items():
        spark.conf.set(key, value)


def songs(spark):
    values = {"artist": F.sha2(F.col("id").cast("string"), 256), "year": F.lit(2000), "genre": F.concat(F.lit("g"), F.col("id") % 3)}
    return spark.range(4000).select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SONG_SCHEMA])


def test_rows_of_one_row_group_are_spread(spark, one_row_group):
    found = rows_by_task(spread(one_row_group(songs(spark))))
    assert sum(found) == 4000 and len(found) >= 8 and max(found) < 1000


def test_records_of_one_row_group_are_taken_apart_by_all_cores(spark, one_row_group):
    columns = [F.lit("f").alias("file_name"), F.lit(None).cast("timestamp").alias("landed_at"), (F.col("id") + 1).cast("int").alias("line_no"), F.sha2(F.col("id").cast("string"), 256).alias("text")]
    lines = export_files.clean_lines(one_row_group(spark.range(4000).select(*columns)))
    found = rows_by_task(export_files.split_records(lines, export_files.marked_lines(lines)))
    assert sum(found) == 4000 and max(found) < 1000


def test_records_are_dealt_without_a_sort(spark):
    columns = "'f' as file_name", "timestamp '2024-01-01' as landed_at", "cast(id + 1 as int) as line_no", "'a,b\\r' as text"
    lines = export_files.clean_lines(spark.range(3).selectExpr(*columns))
    records = export_files.split_records(lines, export_files.marked_lines(lines))
    assert "RoundRobinPartitioning" not in records._jdf.queryExecution().toString()
    assert [r.text for r in records.collect()] == ["a,b"] * 3


def test_feature_arrays_are_written_by_all_cores(spark, one_row_group, tmp_path):
    written = features.export_feature_arrays(one_row_group(songs(spark)), str(tmp_path / "model"), str(tmp_path / "arrays"))
    found = written.groupBy("_metadata.file_path").count().collect()
    assert sum(r["count"] for r in found) == 4000 and max(r["count"] for r in found) < 1000


def test_missing_numbers_are_filled_by_all_cores(spark, one_row_group):
    filled = imputation.fill_with_medians(one_row_group(songs(spark))).select(*SONG_COLUMNS)
    found = rows_by_task(filled)
    assert sum(found) == 4000 and max(found) < 1000
