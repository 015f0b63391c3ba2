"""The Spark loaders agree with a plain-Python reading of the same lines."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tableflow import jobs
from tableflow.plans import loading
from tableflow.schema import SONG_COLUMNS
from tableflow.session import read_source
from tableflow.sources import export_files, tables

from .brute_force import lenient, validated


def _lines_by_file(df):
    out = defaultdict(list)
    for r in df.select("file_name", "line_no", "text").collect():
        out[r.file_name].append((r.line_no, r.text))
    return out


def _key(row):
    return tuple(("nan",) if isinstance(v, float) and math.isnan(v) else (repr(type(v)), v) for v in row)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_validated_load_matches_python_reading(spark, data_root, folder):
    lines = read_source(spark, str(data_root / folder), "song_lines")
    expected_valid, expected_rejected = validated(_lines_by_file(lines))
    checked = loading.validated_records(lines)
    got_valid = [
        tuple(r)
        for r in checked.where(F.col("reason").isNull()).drop("landed_at", "text", "reason").collect()
    ]
    got_rejected = [
        tuple(r)
        for r in checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "text").collect()
    ]
    assert sorted(map(_key, got_valid)) == sorted(map(_key, expected_valid))
    assert sorted(got_rejected) == sorted(expected_rejected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lenient_load_matches_python_reading(spark, data_root, folder):
    lines = read_source(spark, str(data_root / folder), "song_lines")
    expected = lenient(_lines_by_file(lines))
    got = [tuple(r) for r in loading.parsed_catalog(lines).collect()]
    assert sorted(map(_key, got)) == sorted(map(_key, expected))


def test_load_catalog_replaces_table_and_counts(spark, data_root, tmp_path):
    lines = read_source(spark, str(data_root / "sf0.001"), "song_lines")
    stored, n = loading.load_catalog(lines, "catalog_load_test", str(tmp_path / "v1"))
    assert n == stored.count()
    assert stored.select("id").distinct().count() == n
    again, n2 = loading.load_catalog(lines.limit(50), "catalog_load_test", str(tmp_path / "v2"))
    assert again.count() == n2 < n
    assert spark.table("catalog_load_test").count() == n2


def test_validated_load_fills_both_tables(spark, data_root, tmp_path):
    lines = read_source(spark, str(data_root / "sf0.001"), "song_lines")
    valid, rejected = validated(_lines_by_file(lines))
    catalog, quarantine, sizes = loading.load_catalog_validated(lines, "valid_test", "rejected_test", str(tmp_path / "v1"))
    assert sorted(_key(r) for r in catalog.collect()) == sorted(map(_key, valid))
    assert sorted(map(tuple, quarantine.collect())) == sorted(rejected)
    assert sizes == {"n_valid": len(valid), "n_rejected": len(rejected)}
    # Made-up file: a header without records leaves both tables empty.
    header = spark.createDataFrame([("a.csv", None, 1, ",".join(SONG_COLUMNS))], lines.select("file_name", "landed_at", "line_no", "text").schema)
    loading.load_catalog_validated(header, "valid_test", "rejected_test", str(tmp_path / "v2"))
    assert spark.table("valid_test").isEmpty() and spark.table("rejected_test").isEmpty()


def test_later_sessions_find_the_catalog_and_the_vocabulary(spark, data_root):
    source = str(data_root / "sf0.001")
    jobs.load_catalog(spark, str(data_root / "odd"), table="lasting_catalog")
    n = jobs.load_catalog(spark, source, table="lasting_catalog").count()
    jobs.index_genres(spark, source, vocabulary="lasting_genres")
    encoded = jobs.encode_incoming(spark, source).collect()
    tables.drop_table(spark, "lasting_catalog")  # as in a session whose catalog is new
    later = spark.newSession()
    assert jobs.open_catalog(later, "lasting_catalog").count() == n
    assert later.table("lasting_catalog").count() == n
    again = jobs.encode_incoming(later, source, vocabulary="lasting_genres").collect()
    assert sorted(map(repr, again)) == sorted(map(repr, encoded))


def test_loading_scans_the_lines_three_times(spark, data_root):
    """One scan marks headers and record boundaries; plain and multi-line records take one each."""
    lines = read_source(spark, str(data_root / "sf0.001"), "song_lines")
    records, marked = loading.records_of(lines)
    plan = export_files.parse_lenient(records, marked)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation [" in line and "text#" in line for line in plan.splitlines()) == 2


def test_duplicate_deliveries_compares_whole_content(spark):
    # Made-up export lines for the test: b repeats a, c differs from a in one line.
    rows = [
        ("a.csv", 1, "h"), ("a.csv", 2, "x"),
        ("b.csv", 1, "h"), ("b.csv", 2, "x"),
        ("c.csv", 1, "h"), ("c.csv", 2, "y"),
    ]
    landed = {"a.csv": "2026-01-01 00:00:00", "b.csv": "2026-01-02 00:00:00", "c.csv": "2026-01-01 00:00:00"}
    df = spark.createDataFrame(
        [(f, landed[f], n, t) for f, n, t in rows], "file_name string, landed string, line_no int, text string"
    ).withColumn("landed_at", F.to_timestamp("landed")).drop("landed")
    got = [tuple(r) for r in loading.duplicate_deliveries(df).collect()]
    assert got == [("b.csv", "a.csv", 2)]
