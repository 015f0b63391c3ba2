"""Suggested artists against comparing every two names."""

import random
from collections import Counter

import pytest

from tableflow import jobs
from tableflow.plans import spelling
from tableflow.session import read_source

from .test_refresh_and_repair import song_key


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_suggestions(songs, received):
    known, asked = (Counter(song_key(a) for a in names if a is not None) for names in (songs, received))
    rows = []
    for name in asked.keys() - known.keys():
        most = min(2, len(name) // 4)
        near = [(d, -n, k) for k, n in known.items() if abs(len(k) - len(name)) <= most and (d := edits(name, k)) <= most]
        if near:
            rows.append((name, min(near)[2], min(near)[0], asked[name]))
    return sorted(rows)


def test_suggestions_for_made_up_names(spark):
    rng = random.Random(1)
    word = lambda n: "".join(rng.choice("abé漢 ") for _ in range(n)).strip() or "a"
    known = [word(rng.choice([1, 3, 4, 5, 7, 8, 9, 12, 61, 62, 63, 64, 65, 66, 67, 130])) for _ in range(250)]

    def misspelled(name):
        letters = list(name)
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(letters) + 1)
            letters[at : at + rng.randint(0, 1)] = rng.choice(["", "b", "😀"])
        return "".join(letters)

    received = [misspelled(rng.choice(known)) for _ in range(500)] + [None, "", known[0].upper(), " x "]
    tables = [spark.createDataFrame([(a,) for a in names], "artist string") for names in (known * 2 + known[:50] + [None], received)]
    expected = plain_suggestions(known * 2 + known[:50], received)
    assert sorted(map(tuple, spelling.suggest_artists(*tables).collect())) == expected
    assert {len(name) > 64 for name, *_ in expected} == {True, False}


def test_blank_short_and_repeated_names(spark):
    known = [None, "", " ", "a", "ab", "abc", "ABC ", "abcd", "abcdef", "abcdefg", "abcdefg"]
    received = [None, "", " ", "b", "abd", "abcx", "abcx", "bcd", "xabc", "abcdeg", "xbcdefgy", "cdefghij", "abcdefgij"]
    tables = [spark.createDataFrame([(a,) for a in names], "artist string") for names in (known, received)]
    found = sorted(map(tuple, spelling.suggest_artists(*tables).collect()))
    assert found == plain_suggestions(known, received)
    assert ("abcx", "abc", 1, 2) in found and ("xbcdefgy", "abcdefg", 2, 1) in found
    assert spelling.suggest_artists(tables[0].limit(0), tables[1]).collect() == []


def test_known_names_have_few_traces():
    name = "the same names and others, over and over again and once more"
    assert all(len(spelling.known_traces(name[:n])) <= max(15, 2 * n) for n in range(len(name)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_suggestions_for_received_songs(spark, data_root, folder):
    source = str(data_root / folder)
    names = [[r.artist for r in read_source(spark, source, t).select("artist").collect()] for t in ("songs", "incoming_songs")]
    assert sorted(map(tuple, jobs.artist_spelling_suggestions(spark, source).collect())) == plain_suggestions(*names)


def test_traces_are_never_broadcast(spark):
    songs, received = (spark.createDataFrame([(name,)], "artist string") for name in ("The Same Name", "The Sane Name"))
    plan = spelling.suggest_artists(songs, received)._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "trace#" in line]
    assert len(joins) == 1 and "SortMergeJoin" in joins[0]
