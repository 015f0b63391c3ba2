"""Artist circles and filled numbers against plain Python readings of the same songs."""

import math
import random
import re
from collections import defaultdict

import pytest

from tableflow import jobs
from tableflow.operators.components import connected_components
from tableflow.plans import artists, imputation
from tableflow.schema import SONG_COLUMNS, SONG_FIELDS, SONG_SCHEMA
from tableflow.session import read_source

from .test_refresh_and_repair import song_key


def plain_circles(songs):
    partners = defaultdict(set)
    for r in songs:
        if r.artist is None or r.song is None:
            continue
        for credit in re.findall(r"\(feat\. ([^)]*)\)", song_key(r.song)):
            for guest in map(song_key, re.split("[,&]", credit)):
                if guest and guest != song_key(r.artist):
                    partners[song_key(r.artist)].add(guest)
                    partners[guest].add(song_key(r.artist))
    rows, seen = [], set()
    for start in partners:
        if start not in seen:
            circle, waiting = {start}, [start]
            while waiting:
                new = partners[waiting.pop()] - circle
                circle |= new
                waiting += new
            seen |= circle
            rows += [(a, min(circle), len(circle), len(partners[a])) for a in circle]
    return sorted(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_circles_match_a_plain_search(spark, data_root, folder):
    source = str(data_root / folder)
    songs = read_source(spark, source, "songs").collect()
    assert sorted(map(tuple, jobs.artist_circles(spark, source).collect())) == plain_circles(songs)


def test_circles_of_made_up_credits(spark):
    titles = [("A", "x (feat. B, c & D )"), ("b ", "y (Feat. a)"), ("E", "z (feat. e)"), ("F", "no end (feat. G"), ("H", "(feat. I)(feat. , J)"), ("J", "(feat. É)"), (None, "(feat. K)"), ("L", None), ("é", "(feat. M (feat. N)")]
    songs = spark.createDataFrame([tuple({"artist": a, "song": s}.get(c) for c in SONG_COLUMNS) for a, s in titles], SONG_SCHEMA)
    found = sorted(map(tuple, artists.artist_circles(songs).collect()))
    assert found == plain_circles(songs.collect())
    assert {r[1]: r[2] for r in found} == {"a": 4, "h": 5}
    assert artists.artist_circles(songs.limit(0)).collect() == []


def test_long_chains_are_one_component(spark):
    links = [(f"n{i * 37 % 500:03}", f"n{(i + 1) * 37 % 500:03}") for i in range(499)] + [("x", "x"), ("y", "z"), ("z", "y")]
    found = connected_components(spark.createDataFrame(links, "a string, b string")).collect()
    assert sorted(map(tuple, found)) == [*[(f"n{i:03}", "n000") for i in range(500)], ("y", "y"), ("z", "y")]


def plain_fill(songs):
    missing = lambda v: v is None or v != v
    numbers = [(i, kind) for i, (_, kind) in enumerate(SONG_FIELDS) if kind in ("int", "double")]
    values = defaultdict(list)
    for r in songs:
        for i, _ in numbers:
            if not missing(r[i]):
                values[i].append(r[i])
                if r.artist is not None:
                    values[i, song_key(r.artist)].append(r[i])
    middle = {k: sorted(v)[math.ceil(len(v) / 2) - 1] for k, v in values.items()}
    filled = []
    for r in songs:
        row = list(r)
        for i, kind in numbers:
            if missing(row[i]):
                own = r.artist is not None and middle.get((i, song_key(r.artist)))
                row[i] = own if own is not None and own is not False else middle.get(i, 0 if kind == "int" else 0.0)
        filled.append(repr(tuple(row)))
    return sorted(filled)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_filled_numbers_are_the_artists_medians(spark, data_root, folder):
    source = str(data_root / folder)
    found = jobs.impute_missing_numbers(spark, source)
    assert sorted(repr(tuple(r)) for r in found.collect()) == plain_fill(read_source(spark, source, "songs").collect())


def test_columns_without_any_number_become_zero(spark):
    row = lambda **v: tuple(v.get(c) for c in SONG_COLUMNS)
    songs = spark.createDataFrame([row(artist="A", year=1), row(artist=" a", year=4), row(artist="a"), row(), row(artist="b", tempo=math.nan), row(artist="b", year=9)], SONG_SCHEMA)
    assert sorted(repr(tuple(r)) for r in imputation.fill_with_medians(songs).collect()) == plain_fill(songs.collect())
    assert imputation.fill_with_medians(songs.limit(0)).collect() == []


def test_medians_of_all_songs_are_found_among_few_numbers(spark, monkeypatch):
    rng = random.Random(2)
    odd = [None, math.nan, math.inf, -math.inf, -0.0, 90.5]
    row = lambda: {"artist": rng.choice([None, "A", " a", "b", "É", "e\u0301", ""]), "tempo": rng.choice([*odd, *[rng.gauss(100, 30) for _ in odd]]), "duration_ms": rng.choice([None, rng.randint(1, 10**6)]), "key": 3, "song": "x"}
    songs = [tuple(map(r.get, SONG_COLUMNS)) for r in (row() for _ in range(3000))]
    songs = spark.createDataFrame(songs + songs[:500], SONG_SCHEMA)
    sorted_numbers, medians = {}, imputation.medians

    def counted(counts, *keys):
        sorted_numbers[keys] = counts.count()
        return medians(counts, *keys)

    monkeypatch.setattr(imputation, "medians", counted)
    assert sorted(repr(tuple(r)) for r in imputation.fill_with_medians(songs).collect()) == plain_fill(songs.collect())
    assert sorted_numbers["column",] < 200


def test_songs_without_gaps_are_not_moved(spark):
    full = tuple({"string": "a", "boolean": True, "int": 1, "double": 0.5}[kind] for _, kind in SONG_FIELDS)
    songs = spark.createDataFrame([full] * 20, SONG_SCHEMA)
    filled = imputation.fill_with_medians(songs)
    place = "spark_partition_id()"
    assert filled.selectExpr(place).distinct().count() == songs.selectExpr(place).distinct().count()
    assert list(map(tuple, filled.collect())) == [full] * 20
