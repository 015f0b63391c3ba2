"""Refreshes, repairs and inferred loads against plain Python readings of the same rows."""

import math
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tableflow import jobs
from tableflow.plans import inference, loading, refresh, repair
from tableflow.schema import SONG_COLUMNS, SONG_SCHEMA
from tableflow.session import read_source, run_dir
from tableflow.sources import tables

from .brute_force import validated


def song_key(text):
    return re.sub(r"^[\s ]+|[\s ]+$", "", unicodedata.normalize("NFC", text)).lower()


def plain_changes(before, after):
    value = lambda v: "nan" if isinstance(v, float) and math.isnan(v) else v
    songs = defaultdict(lambda: (Counter(), Counter()))
    for side, rows in enumerate((before, after)):
        for r in rows:
            if r.artist is not None and r.song is not None:
                songs[song_key(r.artist), song_key(r.song)][side][tuple(value(r[c]) for c in SONG_COLUMNS)] += 1
    kind = lambda a, b: "added" if not a else "changed" if b else "removed"
    return sorted((*k, a.total(), b.total(), kind(a, b)) for k, (a, b) in songs.items() if a != b)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refresh_reports_each_song_that_differs(spark, data_root, folder):
    source = str(data_root / folder)
    found = sorted(map(tuple, jobs.refresh_changes(spark, source, table="refresh_test").collect()))
    later = spark.newSession()
    after = jobs.open_catalog(later, "refresh_test").select(*SONG_COLUMNS).collect()
    assert found == plain_changes(read_source(spark, source, "songs").collect(), after) and found
    again = refresh.refresh_catalog(spark, read_source(spark, source, "song_lines"), "refresh_test", run_dir(spark, "again"))
    assert again.isEmpty() and spark.table("refresh_test").count() == len(after)


def test_rows_that_only_swap_values_or_copies_are_changes(spark):
    row = lambda song, **v: tuple({"artist": " Ä ", "song": song, **v}.get(c) for c in SONG_COLUMNS)
    before = [row("copies"), row("copies"), row("null", key=1), row("nan", tempo=math.nan), row("zero", energy=0.0), row("swap", year=1), row("swap", year=2), row("old"), row(None)]
    after = [row("copies"), row("null", mode=1), row("NAN", tempo=math.nan), row("nan", tempo=math.nan), row("zero", energy=-0.0), row("swap", year=2), row("swap", year=1), row("new")]
    found = refresh.compare_catalogs(*[spark.createDataFrame(rows, SONG_SCHEMA) for rows in (before, after)])
    assert sorted((r.title_key, r.n_before, r.n_after, r.change) for r in found.collect()) == [
        ("copies", 2, 1, "changed"), ("nan", 1, 2, "changed"), ("new", 0, 1, "added"), ("null", 1, 1, "changed"), ("old", 1, 0, "removed")
    ]


def test_tables_can_be_read_while_they_are_replaced(spark, tmp_path, monkeypatch):
    for version in range(3):
        spark.range(version + 1).write.parquet(str(tmp_path / f"it's {version}"))
    tables.point_table(spark, "moved_table", str(tmp_path / "it's 0"))
    with monkeypatch.context() as whole:
        whole.setattr(tables, "drop_table", lambda *_: pytest.fail("the table would be missing for a moment"))
        for version in (1, 2):
            assert tables.point_table(spark, "moved_table", str(tmp_path / f"it's {version}")).count() == version + 1
            assert spark.table("moved_table").count() == version + 1
    spark.range(2).selectExpr("id as other").write.parquet(str(tmp_path / "columns"))
    assert tables.point_table(spark, "moved_table", str(tmp_path / "columns")).columns == ["other"]


# --- repair -----------------------------------------------------------------


def plain_repair(text, header):
    """Values of a record with rewritten length and tempo, or None if others are bad as well."""
    fields, place = text.split(","), header.split(",").index
    length, tempo = fields[place("duration_ms")], fields[place("tempo")]
    if m := re.fullmatch(r"([0-9]+):([0-5][0-9])", length):
        fields[place("duration_ms")] = str((int(m[1]) * 60 + int(m[2])) * 1000)
    if m := re.fullmatch(r"([+-]?(?:\d+(?:\.\d*)?|\.\d+))[ \t]*bpm", tempo, re.IGNORECASE):
        fields[place("tempo")] = m[1]
    return ",".join(fields)


def keys(df):
    return [(r.file_name, r.line_no) for r in df.select("file_name", "line_no").collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_record_is_in_one_table(spark, data_root, folder, monkeypatch):
    lines = read_source(spark, str(data_root / folder), "song_lines")
    loaded = repair.load_release(lines, run_dir(spark, "load"), "repair_test")
    valid, rejected = keys(loaded[repair.CATALOG]), keys(loaded[repair.QUARANTINE])

    def sides():
        now = tables.open_release(spark, "repair_test")
        return sorted(keys(now[repair.CATALOG])), sorted(keys(now[repair.QUARANTINE]))

    with monkeypatch.context() as stopped:  # a job that ends before it publishes
        stopped.setattr(tables, "release", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            repair.repair_quarantine(spark, lines, run_dir(spark, "repair"), "repair_test")
    assert sides() == (sorted(valid), sorted(rejected))
    repaired = keys(repair.repair_quarantine(spark, lines, run_dir(spark, "repair"), "repair_test"))
    assert repaired and set(repaired) <= set(rejected)
    expected = sorted(valid + repaired), sorted((Counter(rejected) - Counter(repaired)).elements())
    assert sides() == expected
    assert repair.repair_quarantine(spark, lines, run_dir(spark, "repair"), "repair_test").isEmpty()
    assert sides() == expected
    assert spark.table(repair.CATALOG).count() == len(valid) + len(repaired)


def test_only_lengths_and_tempos_are_rewritten(spark, data_root, tmp_path):
    header = ",".join(reversed(SONG_COLUMNS)) + ",more"
    # Made-up records for the test, by their length, tempo and year.
    values = [("3:05", "90 bpm", "1999"), ("3:5", "90", "1999"), ("0:59", "NA", "x"), ("12:00", "", "2"), ("99999999999999999999:00", "1", "1"), ("600000:00", "1", "1"),
              ("1", ".5\tBPM", "1"), ("1", "1e2 bpm", "1"), ("1", "+7bPm", "1"), ("", "bpm", "1"), ("00:00", "5. Bpm", "007"), ("5", "6", "7")]
    records = [",".join([{"duration_ms": d, "tempo": t, "year": y, "song": f"s{i}"}.get(c, "") for c in reversed(SONG_COLUMNS)] + ["z"]) for i, (d, t, y) in enumerate(values)]
    lines = spark.createDataFrame([("f", None, n, text) for n, text in enumerate([header, *records], 1)], "file_name string, landed_at timestamp, line_no int, text string")
    rejected = loading.quarantine_records(lines)
    rewritten = {"f": list(enumerate([header, *[plain_repair(r, header) for r in records]], 1))}
    bad = set(keys(rejected))
    expected = sorted(repr(tuple(r)) for r in validated(rewritten)[0] if (r[0], r[1]) in bad)
    found = repair.repaired_records(rejected, lines).collect()
    assert sorted(repr(tuple(r)) for r in found) == expected
    assert sorted(r.line_no - 2 for r in found) == [0, 3, 6, 8, 10]


# --- inferred loads ---------------------------------------------------------


def plain_types(files):
    values, names = defaultdict(list), set()
    for header, records in files:
        names |= set(header)
        for fields in records:
            for name, v in zip(header, fields):
                values[name].append(v)
    number = lambda v: re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[Nn][Aa][Nn]", v)
    whole = lambda bits: lambda v: re.fullmatch("[+-]?[0-9]+", v) and -(2 ** (bits - 1)) <= int(v) < 2 ** (bits - 1)
    tests = {"int": whole(32), "bigint": whole(64), "double": number, "boolean": lambda v: v.lower() in ("true", "false"), "string": lambda v: True}
    read = {"int": int, "bigint": int, "double": lambda v: "nan" if v.lower() == "nan" else float(v), "boolean": str.lower, "string": str}
    rows = []
    for name in names:
        present = [v for v in values[name] if v != ""]
        kind = next(k for k, test in tests.items() if all(map(test, present))) if present else "string"
        rows.append((name, kind, sum(len(r) for _, r in files), sum(len(r) for _, r in files) - len(present), len({read[kind](v) for v in present})))
    return sorted(rows)


def test_inferred_load_of_made_up_files(spark, tmp_path):
    kinds = [["7", "007", "-1"], ["7", "3000000000"], ["1", "2.50", "2.5", "NaN", "nan", "-0.0", "0"], ["true", "TRUE", "False"], ["NA", "1"], ["", ""], ["99999999999999999999", "1"]]
    names = [*SONG_COLUMNS, "source_rank"]
    record = lambda i, width: [kinds[c % 7][i % len(kinds[c % 7])] for c in range(width)]
    files = [(names, [record(i, 19) for i in range(9)]), (SONG_COLUMNS[::-1], [record(0, 18)[::-1], record(1, 18)[::-1], [*record(2, 18)[::-1]]]), (SONG_COLUMNS, [record(3, 5), record(4, 18)])]
    rows = [(f"f{n}", None, i, ",".join(text)) for n, (header, records) in enumerate(files) for i, text in enumerate([header, *records], 1)]
    rows += [("f2", None, 4, "#,comment"), ("f1", None, 5, ",".join([*record(2, 18)[::-1], "surplus"])), ("none", None, 1, "artist,song"), ("none", None, 2, "a,b")]
    files[1][1].append(record(2, 18)[::-1])
    lines = spark.createDataFrame(rows, "file_name string, landed_at timestamp, line_no int, text string")
    stored = inference.load_inferred(lines, "inferred_test", str(tmp_path / "load"))
    assert sorted(map(tuple, inference.describe_inferred(stored).collect())) == plain_types(files)
    assert stored.select("id").distinct().count() == 15 == spark.table("inferred_test").count()
    assert sorted(map(tuple, inference.infer_catalog_schema(lines).collect())) == [r[:2] for r in plain_types(files)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_inferred_load_has_the_inferred_types(spark, data_root, folder):
    source = str(data_root / folder)
    found = jobs.load_catalog_inferred(spark, source).collect()
    assert {(r.column_name, r.data_type) for r in found} == {tuple(r) for r in jobs.infer_catalog_schema(spark, source).collect()}
    checked = loading.validated_records(read_source(spark, source, "song_lines"))
    headed = checked.where(F.coalesce("reason", F.lit("")) != "no_header").count()
    assert {r.n_rows for r in found} == {headed}
    assert next(r for r in found if r.column_name == "song").n_distinct > 1
