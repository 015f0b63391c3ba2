"""Kept catalog versions and the way of export files, against plain Python readings of the same rows."""

import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tableflow import jobs
from tableflow.plans import loading, monitoring
from tableflow.plans.versions import CatalogVersions
from tableflow.schema import SONG_COLUMNS
from tableflow.session import read_source, run_dir

from .brute_force import lenient, validated


def landings(lines):
    landed, texts = {}, defaultdict(list)
    for r in lines.distinct().collect():
        landed[r.file_name] = max(r.landed_at, landed.get(r.file_name, r.landed_at))
        texts[r.file_name].append((r.line_no, r.text))
    return landed, {name: sorted(rows) for name, rows in texts.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_versions_hold_what_each_run_had_seen(spark, data_root, folder):
    source = str(data_root / folder)
    lines, log = read_source(spark, source, "song_lines"), read_source(spark, source, "catalog_refreshes")
    landed, _ = landings(lines)
    runs = sorted((r for r in log.collect() if r.replaced_at), key=lambda r: (r.replaced_at, r.refresh_id))[-5:]
    records = loading.ef.parse_lenient(*loading.records_of(lines)).groupBy("file_name").count()
    n_records = dict(map(tuple, records.collect()))
    seen = lambda run: [name for name, at in landed.items() if at < run.started_at]
    expected = [(r.refresh_id, r.replaced_at, r is runs[-1], len(seen(r)), sum(n_records.get(n, 0) for n in seen(r))) for r in runs]
    assert sorted(map(tuple, jobs.catalog_versions(spark, source).collect())) == sorted(expected) and expected


def day(n, hour=0):
    return datetime(2026, 1, 1) + timedelta(days=n, hours=hour)


def test_old_versions_go_and_readers_are_not_disturbed(spark):
    header = ",".join(SONG_COLUMNS)
    texts = lambda n: [header, *[f"artist {n},song {i}" for i in range(n + 1)]]
    lines = spark.createDataFrame([(f"f{n}", day(n), i, t) for n in range(6) for i, t in enumerate(texts(n), 1)], "file_name string, landed_at timestamp, line_no int, text string")
    # The run of day 3 is slow and is published after that of day 4; that of day 2 fails.
    runs = [(n, day(n), {2: None, 3: day(4, 9)}.get(n, day(n, 2))) for n in range(7)]
    log = lambda days: spark.createDataFrame(runs[:days], "refresh_id long, started_at timestamp, replaced_at timestamp")
    name = "kept_" + os.path.basename(run_dir(spark, "x")).replace("-", "_")
    kept = CatalogVersions(spark, name, keep=2)
    found = lambda: sorted((r.refresh_id, r.is_current, r.n_files, r.n_rows) for r in kept.describe().collect())
    assert found() == []
    kept.follow(lines, log(2))
    assert found() == [(0, False, 0, 0), (1, True, 1, 1)]
    reader = kept.open()[kept.view(1)]
    first = {path.removeprefix("file:") for path in kept._made}
    kept.follow(lines, log(4))
    assert found() == [(1, False, 1, 1), (3, True, 3, 6)] and reader.count() == 1
    assert sorted(os.path.basename(path) for path in first if os.path.exists(path)) == ["1"]
    kept.follow(lines, log(5))
    assert found() == [(3, True, 3, 6), (4, False, 4, 10)]
    assert not any(map(os.path.exists, first))
    kept.follow(lines, log(5))
    kept.make_current(4)
    later = CatalogVersions(spark.newSession(), name, keep=2)
    assert later.open()[name].count() == 10 == later.spark.table(name).count()
    assert later.spark.table(name).select("id").distinct().count() == 10
    later.follow(lines, log(7))
    assert found() == [(5, False, 5, 15), (6, True, 6, 21)]
    # Another process wrote the versions before, so their files stay and are listed.
    assert sorted(map(os.path.basename, later.left_over())) == ["3", "4"]
    with pytest.raises(ValueError):
        kept.make_current(3)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_traces_match_a_plain_reading(spark, data_root, folder):
    source = str(data_root / folder)
    read = lambda name: read_source(spark, source, name)
    landed, texts = landings(read("song_lines"))
    n_valid = defaultdict(int)
    for r in loading.validated_records(read("song_lines")).where("reason is null").collect():
        n_valid[r.file_name] += 1
    requests, runs = read("fetch_manifest").collect(), read("catalog_refreshes").where("replaced_at is not null").collect()
    attempts = read("staging_status").where("status = 'ok'").collect()
    staged = defaultdict(list)
    for r in attempts:
        staged[r.request_id].append(r.attempted_at)
    expected = []
    for name in {r.file_name for r in requests} | set(landed):
        own, at = [r for r in requests if r.file_name == name], landed.get(name)
        least = lambda values: min(values, default=None)
        expected.append((
            name, least(r.requested_at for r in own if r.requested_at), least(t for r in own for t in staged[r.request_id]), at,
            n_valid[name] if at else None, least(r.replaced_at for r in runs if at and r.started_at > at),
        ))
    assert sorted(map(repr, map(tuple, jobs.trace_exports(spark, source).collect()))) == sorted(map(repr, expected))


def test_a_run_that_starts_as_a_file_lands_has_not_seen_it(spark):
    files = spark.createDataFrame([("a", day(1)), ("b", day(1, 5)), ("c", day(3)), ("d", day(9))], "file_name string, landed_at timestamp")
    runs = [(1, day(1), day(1, 1)), (2, day(1, 5), day(8)), (3, day(2), day(7)), (4, day(4), None), (5, day(5), day(6))]
    log = spark.createDataFrame(runs, "refresh_id long, started_at timestamp, replaced_at timestamp")
    found = {r.file_name: r.published_at for r in monitoring.first_refresh_after(files, log).collect()}
    assert found == {"a": day(6), "b": day(6), "c": day(6), "d": None}
    assert {r.published_at for r in monitoring.first_refresh_after(files, log.limit(0)).collect()} == {None}
