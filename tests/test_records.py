"""Record boundaries and fields of export files, on lines made up for each case."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tableflow.plans import etl
from tableflow.sources import export_files, tables


def records(spark, *texts):
    rows = [("f", datetime(2026, 1, 1), i + 1, t) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, "file_name string, landed_at timestamp, line_no int, text string")
    found = export_files.split_records(lines, export_files.marked_lines(lines)).select("record_line", export_files.split_fields(F.col("text")).alias("fields"))
    return {r.record_line: r.fields for r in found.collect()}


def test_long_and_quoted_fields(spark):
    long = "x" * 100_000
    assert records(
        spark,
        f'"{long}",1',
        f'"{long}, ""{long}""",2',
        'a "b, c" d,3',
        '"say ""hi""",,4',
        '"",5',
        '"a" and "b",6',
    ) == {
        1: [long, "1"],
        2: [f'{long}, "{long}"', "2"],
        3: ['a "b, c" d', "3"],
        4: ['say "hi"', "", "4"],
        5: ["", "5"],
        6: ['"a" and "b"', "6"],
    }


def test_comments_with_a_quote_open_nothing(spark):
    assert records(spark, "a,1", '# 12" mixes', "b,2", '"c', 'd",3', '# 7" mixes', '"e', '# 5,4"', "g,5") == {
        1: ["a", "1"],
        3: ["b", "2"],
        4: ["c\nd", "3"],
        7: ["e\n# 5,4"],
        9: ["g", "5"],
    }


def test_failed_staging_leaves_the_catalog(spark, tmp_path):
    old = spark.range(3)
    tables.overwrite_table(old, "kept_catalog", f"{tmp_path}/old")
    rows = [(1, f"file://{tmp_path}/missing.csv", "songs/a.csv", datetime(2026, 1, 1), True)]
    manifest = spark.createDataFrame(rows, "request_id long, uri string, file_name string, requested_at timestamp, overwrite boolean")
    with pytest.raises(RuntimeError, match="staged"):
        etl.etl_job(spark, manifest, f"{tmp_path}/landing", f"{tmp_path}/out", catalog_table="kept_catalog")
    assert spark.table("kept_catalog").count() == 3
