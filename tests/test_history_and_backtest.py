"""Popularity over time and year-by-year model tests, against plain Python readings of the same rows."""

import math
import uuid
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableflow import jobs
from tableflow.functions.text import normalized_key
from tableflow.plans import backtest, loading
from tableflow.plans.history import extend_history
from tableflow.schema import SONG_COLUMNS
from tableflow.session import read_source, run_dir

from .test_models import made_up_songs

COLUMNS = ["artist_key", "title_key", "popularity", "valid_from", "valid_to"]


def runs_of(daily):
    """The periods of ``{(artist, title): {date: popularity}}``."""
    found = []
    for song, values in daily.items():
        starts = [(value, next(days)[0]) for value, days in groupby(sorted(values.items()), key=lambda v: v[1])]
        ends = [start for _, start in starts[1:]] + [None]
        found += [(*song, value, start, end) for (value, start), end in zip(starts, ends)]
    return sorted(found, key=repr)


def rows_of(history):
    return sorted(map(tuple, history.select(*COLUMNS).collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_matches_a_plain_reading_in_one_run_or_several(spark, data_root, folder):
    lines = read_source(spark, str(data_root / folder), "song_lines")
    repeated = {r.file_name for r in loading.duplicate_deliveries(lines).collect()}
    keys = [normalized_key(F.col("artist")).alias("a"), normalized_key(F.col("song")).alias("s")]
    daily = defaultdict(dict)
    for r in loading.validated_records(lines).where("reason is null").select("file_name", "popularity", *keys).collect():
        if r.file_name not in repeated and None not in tuple(r):
            day = date.fromisoformat(r.file_name.partition("drop_date=")[2][:10])
            daily[r.a, r.s][day] = max(r.popularity, daily[r.a, r.s].get(day, r.popularity))
    expected = runs_of(daily)
    name = f"history_{uuid.uuid4().hex[:8]}"
    landings = sorted(r[0] for r in lines.groupBy("file_name").agg(F.min("landed_at")).select("min(landed_at)").collect())
    landed = lines.join(F.broadcast(lines.groupBy("file_name").agg(F.min("landed_at").alias("first"))), "file_name")
    part = lambda until: landed.where(F.col("first") < until).select(*lines.columns)
    assert 0 < extend_history(part(landings[len(landings) // 2]), name).count()
    assert rows_of(extend_history(lines, name)) == expected and expected
    if folder == "odd":
        assert rows_of(jobs.popularity_history(spark, str(data_root / folder))) == expected


def made_up_files(spark, files):
    """Export files ``(drop day, landing day, {song: popularity})`` of made-up songs by one artist."""
    rows = []
    for number, (drop, landed, songs) in enumerate(files):
        name = f"drop_date={date(2026, 1, drop)}/part-{number}.csv"
        at = datetime(2026, 2, 1) + timedelta(days=landed)
        texts = [",".join(SONG_COLUMNS), *[",".join({"artist": "A", "song": s, "popularity": str(p)}.get(c, "") for c in SONG_COLUMNS) for s, p in songs]]
        rows += [(name, at, i, text) for i, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp, line_no int, text string")


def test_late_files_correct_the_periods_they_fall_into(spark):
    day = lambda n: date(2026, 1, n)
    files = [(1, 0, [("x", 5), ("y", 1)]), (9, 1, [("x", 5)]), (5, 2, [("x", 7), ("x", 6)]), (3, 3, [("x", 7)]), (9, 4, [("x", 8)]), (12, 5, [("x", 5)])]
    name = f"late_{uuid.uuid4().hex[:8]}"
    found = []
    for n in range(1, len(files) + 1):
        history = extend_history(made_up_files(spark, files[:n]), name)
        found.append([tuple(r)[2:] for r in history.where("title_key = 'x'").select(*COLUMNS).orderBy("valid_from").collect()])
    assert found[1] == [(5, day(1), None)]
    assert found[2] == [(5, day(1), day(5)), (7, day(5), day(9)), (5, day(9), None)]
    assert found[3] == [(5, day(1), day(3)), (7, day(3), day(9)), (5, day(9), None)]
    assert found[4] == [(5, day(1), day(3)), (7, day(3), day(9)), (8, day(9), None)]
    # The last file repeats the second one under another date, so it isn't taken in.
    assert found[5] == found[4]
    # Without new files, and for songs that no new file has, nothing is written.
    again = extend_history(made_up_files(spark, files), name)
    assert sorted(again.inputFiles()) == sorted(history.inputFiles())
    assert len({path.partition("-history-")[2][:12] for path in history.inputFiles()}) > 1


def test_history_without_files(spark):
    empty = made_up_files(spark, [(1, 0, [])]).limit(0)
    name = f"empty_{uuid.uuid4().hex[:8]}"
    assert extend_history(empty, name).count() == 0 == extend_history(empty, name).count()
    assert extend_history(made_up_files(spark, [(1, 0, [("x", 5)])]), name).count() == 1


def test_later_rows_never_reach_an_earlier_model(spark):
    rows = [{"year": 2000 + i % 4, "popularity": i * 7 % 50, "energy": i / 40, "genre": f"g{i % 5}"} for i in range(40)]
    later = [r | {"popularity": 10**9, "energy": 1e9} if r["year"] == 2003 else r for r in rows]
    score = lambda rows: {r.year: tuple(r) for r in backtest.backtest_popularity(made_up_songs(spark, rows).coalesce(1), run_dir(spark, "b")).collect()}
    before, after = score(rows), score(later)
    assert {y: before[y] for y in (2001, 2002)} == {y: after[y] for y in (2001, 2002)} and len(before) == 3
    assert score(rows[:1]) == {} == score([])
