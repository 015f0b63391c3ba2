"""Operators on small hand-made inputs, including odd rows."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tableflow.functions.binning import bin_edges, histogram_range
from tableflow.functions.text import genre_normal_form, genre_tags, normalized_key
from tableflow.operators import distributions as dist
from tableflow.operators import encoding as enc
from tableflow.operators import relational as rel
from tableflow.operators.ranking import top_k_per_group
from tableflow.plans import catalog_analytics as analytics
from tableflow.plans import features
from tableflow.plans import quality
from tableflow.sources import export_files as ef


def _numpy_counts(values, bins=20):
    lo, hi = histogram_range(min(values) if values else None, max(values) if values else None)
    counts, _ = np.histogram(np.array(values, dtype=float), bins=bins, range=(lo, hi))
    return counts.tolist()


@pytest.mark.parametrize(
    "values",
    [
        [i / 100 for i in range(101)],
        [5.0, 5.0],
        [0.0, 89.0, 44.5, 4.45, 8.9, 84.55, 89.0],
        [random.Random(7).uniform(-3, 11) for _ in range(500)],
        [],
    ],
)
def test_histogram_matches_numpy(spark, values):
    rows = [(v,) for v in values] + [(None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "x double")
    got = {r.bin: r.n for r in dist.histogram(df, "x").collect()}
    assert [got[i] for i in range(20)] == _numpy_counts(values)


def test_histogram_edges_follow_numpy():
    lo, hi = histogram_range(0, 89)
    assert bin_edges(lo, hi, 20) == list(np.histogram_bin_edges([0, 89], bins=20))
    assert histogram_range(5, 5) == (4.5, 5.5)
    assert histogram_range(None, None) == (0.0, 1.0)


def test_scatter_grid_matches_numpy(spark):
    rnd = random.Random(3)
    pts = [(rnd.random(), rnd.random(), rnd.choice([True, False, None])) for _ in range(400)]
    pts += [(0.5, float("nan"), True), (None, 0.3, False)]
    df = spark.createDataFrame(pts, "x double, y double, c boolean")
    got = {(r.x_bin, r.y_bin, r.c): r.n for r in dist.scatter_grid(df, "x", "y", "c").collect()}
    clean = [p for p in pts if p[0] is not None and p[1] is not None and not math.isnan(p[1])]
    xs = np.array([p[0] for p in clean])
    ys = np.array([p[1] for p in clean])
    ex = np.histogram_bin_edges(xs, bins=20)
    ey = np.histogram_bin_edges(ys, bins=20)
    expected = {}
    for (x, y, c) in clean:
        key = (int((ex[1:-1] <= x).sum()), int((ey[1:-1] <= y).sum()), c)
        expected[key] = expected.get(key, 0) + 1
    assert got == expected


def test_scatter_points_do_not_depend_on_partitioning(spark):
    rows = [(i % 37 / 37, i % 11 / 11, i % 3 == 0) for i in range(3000)]
    df = spark.createDataFrame(rows, "d double, e double, x boolean")
    a = sorted(dist.scatter_points(df, ["d", "e", "x"], 100).collect())
    b = sorted(dist.scatter_points(df.repartition(13).orderBy(F.rand(1)), ["d", "e", "x"], 100).collect())
    assert a == b and len(a) == 100
    assert len(dist.scatter_points(df.limit(20), ["d", "e", "x"], 100).collect()) == 20


def test_scatter_points_sample_repeated_rows_evenly(spark):
    """A point with half of all rows gets about half of the sample, and no more copies than it has."""
    rows = [(0.5, 0.5, None)] * 20000 + [(i / 100, 0.1, True) for i in range(100)] * 200
    df = spark.createDataFrame(rows, "d double, e double, x boolean")
    got = Counter(map(tuple, dist.scatter_points(df, ["d", "e", "x"], 1000).collect()))
    assert sum(got.values()) == 1000
    assert 420 < got[(0.5, 0.5, None)] < 580
    assert len(got) > 90
    few = spark.createDataFrame([(0.5, 0.5, None)] * 7 + [(0.1, float("inf"), True)], df.schema)
    assert Counter(map(tuple, dist.scatter_points(few, ["d", "e", "x"], 10).collect())) == {(0.5, 0.5, None): 7, (0.1, float("inf"), True): 1}


def test_encoding_ranks_ties_nulls_and_unseen(spark, tmp_path):
    fit_rows = [("z",), ("z",), ("b",), ("a",), ("B",), (None,), (None,), (None,), ("",)]
    df = spark.createDataFrame(fit_rows, "g string")
    fit, labels = features.fit_vocabulary(df, ["g"], str(tmp_path / "fit"), one_hot=["g"])
    assert [r.label for r in labels.orderBy("idx").collect()] == ["z", "B", "a", "b"]
    assert fit.widths == {"g": 4}
    probe = spark.createDataFrame([("z",), ("b",), (None,), ("",), ("unseen",)], "g string")
    out = {r.g: (r.g_index, r.g_encoded.size, list(r.g_encoded.indices)) for r in fit.apply(probe).collect()}
    assert out["z"] == (0.0, 4, [0])
    assert out["b"] == (3.0, 4, [3])
    for missing in (None, "", "unseen"):
        assert out[missing] == (4.0, 4, [])
    reopened = features.load_vocabulary(spark, fit.path, ["g"], ["g"])
    assert sorted(map(repr, reopened.apply(probe).collect())) == sorted(map(repr, fit.apply(probe).collect()))


def test_label_ranks_span_partitions(spark):
    rnd = random.Random(2)
    rows = [(f"a{rnd.randint(0, 400)}", f"g{rnd.randint(0, 30)}") for _ in range(5000)]
    df = spark.createDataFrame(rows, "artist string, genre string").repartition(6)
    ranked = enc.rank_labels(enc.label_counts(df, ["artist", "genre"]))
    got = {(r.column, r.label): r.idx for r in ranked.collect()}
    for column, pos in (("artist", 0), ("genre", 1)):
        counts = {}
        for r in rows:
            counts[r[pos]] = counts.get(r[pos], 0) + 1
        order = sorted(counts, key=lambda label: (-counts[label], label.encode()))
        assert {label: got[(column, label)] for label in order} == {label: float(i) for i, label in enumerate(order)}


def test_encoding_without_labels_raises(spark, tmp_path):
    df = spark.createDataFrame([(None,), ("",)], "g string")
    with pytest.raises(ValueError):
        features.fit_vocabulary(df, ["g"], str(tmp_path / "fit"))


def test_fill_missing_only_touches_numbers(spark):
    df = spark.createDataFrame(
        [(None, None, float("nan"), None, None)], "i int, d double, n double, s string, b boolean"
    )
    row = rel.fill_missing(df).first()
    assert (row.i, row.d, row.n, row.s, row.b) == (0, 0.0, 0.0, None, None)


def test_add_row_id_refuses_to_overwrite(spark):
    df = spark.createDataFrame([(1,)], "ID int")
    with pytest.raises(ValueError):
        rel.add_row_id(df)
    ids = rel.add_row_id(spark.range(100).repartition(7).withColumnRenamed("id", "x")).select("id")
    assert ids.distinct().count() == 100


def test_scale_column_is_double(spark):
    df = spark.createDataFrame([(90000,), (None,)], "ms int")
    out = rel.scale_column(df, "ms", 60000.0, "minutes")
    assert dict(out.dtypes)["minutes"] == "double"
    assert [r.minutes for r in out.collect()] == [1.5, None]


@pytest.mark.parametrize(
    "text, expected",
    [
        ('1,"say ""hi"", ok",5', ["1", 'say "hi", ok', "5"]),
        ("a,,b", ["a", "", "b"]),
        ("a,b,", ["a", "b", ""]),
        ("", [""]),
        ('"x\ny",2', ["x\ny", "2"]),
        ('"",z', ["", "z"]),
    ],
)
def test_split_fields(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(ef.split_fields(F.col("t")).alias("f")).first().f
    assert got == expected


def test_conversions(spark):
    df = spark.createDataFrame(
        [("007", "NaN", "TRUE"), ("1.5", "1d", "yes"), ("NA", "null", ""), ("-3", "8.4e-05", "0")],
        "i string, d string, b string",
    )
    exprs = []
    for c, kind in (("i", "int"), ("d", "double"), ("b", "boolean")):
        v, ok = ef.convert(F.col(c), kind)
        exprs += [v.alias(f"{c}_v"), ok.alias(f"{c}_ok")]
    out = [tuple(r) for r in df.select(*exprs).collect()]
    assert out[0][0:2] == (7, True) and math.isnan(out[0][2]) and out[0][3:] == (True, True, True)
    assert out[1] == (None, False, None, False, None, False)
    assert out[2] == (None, True, None, True, None, True)
    assert out[3] == (-3, True, 8.4e-05, True, False, True)


def test_records_span_quoted_line_breaks(spark):
    # Made-up export file for the test: a header, a record whose title holds a
    # line break, a comment, a blank line and a CRLF line.
    lines = [
        (1, "﻿a,b\r"),
        (2, '1,"first'),
        (3, 'second"'),
        (4, "# note"),
        (5, ""),
        (6, "2,plain\r"),
    ]
    df = spark.createDataFrame(
        [("f.csv", n, t) for n, t in lines], "file_name string, line_no int, text string"
    ).withColumn("landed_at", F.current_timestamp())
    lines = ef.clean_lines(df)
    recs = ef.split_records(lines, ef.marked_lines(lines)).orderBy("record_line").collect()
    assert [(r.record_line, r.text) for r in recs] == [(1, "a,b"), (2, '1,"first\nsecond"'), (6, "2,plain")]


def test_genre_tags_and_normal_form(spark):
    df = spark.createDataFrame([(" Pop ,rock,, POP",), (None,), ("",), ("b, a",)], "g string")
    rows = df.select(genre_tags(F.col("g")).alias("t"), genre_normal_form(F.col("g")).alias("n")).collect()
    assert [r.t for r in rows] == [["pop", "rock"], [], [], ["b", "a"]]
    assert [r.n for r in rows] == ["pop, rock", "", "", "a, b"]


def test_normalized_key_composes_and_trims(spark):
    df = spark.createDataFrame([("Beyonce\u0301 ",), ("  BEYONC\u00c9",), (None,)], "a string")
    keys = [r.k for r in df.select(normalized_key(F.col("a")).alias("k")).collect()]
    assert keys == ["beyonc\u00e9", "beyonc\u00e9", None]


def test_top_k_per_group_under_skew(spark):
    rnd = random.Random(11)
    rows = [("hot", rnd.randint(0, 50), i) for i in range(3000)] + [("cold", rnd.randint(0, 50), i) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], 5, buckets=8)
    got = sorted((r.g, r.rank, r.v, r.id) for r in got.collect())
    expected = []
    for g in ("hot", "cold"):
        ordered = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[1], r[2]))[:5]
        expected += [(g, i + 1, v, id_) for i, (_, v, id_) in enumerate(ordered)]
    assert got == sorted(expected)


def test_rank_in_year_matches_window(spark):
    rnd = random.Random(5)
    rows = [("a", "s", rnd.choice([2000, 2000, 2000, 2001, None]), rnd.choice([None, *range(10)])) for _ in range(500)]
    rows += [("solo", "s", 1999, 3)]
    df = spark.createDataFrame(rows, "artist string, song string, year int, popularity int")
    got = sorted(tuple(r) for r in analytics.popularity_rank_in_year(df).collect())
    w = Window.partitionBy("year").orderBy("popularity")
    expected = (
        df.where(F.col("year").isNotNull() & F.col("popularity").isNotNull())
        .select("artist", "song", "year", "popularity", F.percent_rank().over(w).alias("pct_rank"))
    )
    assert got == sorted(tuple(r) for r in expected.collect())


def test_tag_pairs_match_brute_force(spark):
    genres = ["pop, rock", "Rock,pop , jazz", None, "", "pop", "jazz, jazz, blues"]
    df = spark.createDataFrame([(g,) for g in genres], "genre string")
    got = {(r.tag_a, r.tag_b): r.n_rows for r in analytics.tag_cooccurrence(df).collect()}
    expected = {}
    for g in genres:
        tags = sorted({t.strip().lower() for t in (g or "").split(",") if t.strip()})
        for i, a in enumerate(tags):
            for b in tags[i + 1:]:
                expected[(a, b)] = expected.get((a, b), 0) + 1
    assert got == expected


def test_upsert_is_idempotent(spark):
    cols = "artist string, song string, duration_ms int, explicit boolean, year int, popularity int, danceability double, energy double, key int, loudness double, mode int, speechiness double, acousticness double, instrumentalness double, liveness double, valence double, tempo double, genre string"
    # Made-up catalog and received rows for the test.
    base = [("A", "x", 1, True, 2000, 10, 0.1, 0.1, 1, -1.0, 1, 0.1, 0.1, 0.1, 0.1, 0.1, 100.0, "pop")] * 2
    base += [(None, "y", 1, True, 2000, 20, 0.1, 0.1, 1, -1.0, 1, 0.1, 0.1, 0.1, 0.1, 0.1, 100.0, "pop")]
    catalog = spark.createDataFrame(base, cols)
    inc_rows = [
        ("a ", "X", 2, False, 2001, 30, 0.2, 0.2, 2, -2.0, 0, 0.2, 0.2, 0.2, 0.2, 0.2, 120.0, "rock", "2026-01-02 00:00:00"),
        ("A", "x", 3, False, 2002, 40, 0.3, 0.3, 3, -3.0, 0, 0.3, 0.3, 0.3, 0.3, 0.3, 130.0, "jazz", "2026-01-01 00:00:00"),
        ("B", None, 4, False, 2003, 50, 0.4, 0.4, 4, -4.0, 0, 0.4, 0.4, 0.4, 0.4, 0.4, 140.0, "folk", "2026-01-01 00:00:00"),
    ]
    incoming = spark.createDataFrame(inc_rows, cols + ", received string").withColumn(
        "received_at", F.to_timestamp("received")
    ).drop("received")
    once = quality.upsert_songs(catalog, incoming)
    twice = quality.upsert_songs(once, incoming)
    a = sorted(map(repr, once.collect()))
    assert a == sorted(map(repr, twice.collect()))
    assert once.count() == 3
    assert {r.popularity for r in once.collect()} == {20, 30, 50}


def test_odd_line_pairs_across_chunks(spark):
    # Made-up lines for the test: every third line carries an odd quote count.
    rows = [("f", n, '"' if n % 3 == 0 else "x") for n in range(1, 301)] + [("g", 5, '"')]
    df = spark.createDataFrame(rows, "file_name string, line_no int, text string")
    got = sorted((r.file_name, r.line_no, r.k, r.next_line) for r in ef.odd_line_pairs(ef.marked_lines(df), chunk_lines=7).collect())
    expected = [("f", n, n // 3, n + 3 if n < 300 else None) for n in range(3, 301, 3)] + [("g", 5, 1, None)]
    assert got == sorted(expected)
