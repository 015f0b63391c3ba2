"""Approximate statistics stay within their stated error bounds."""

import bisect
from collections import defaultdict

import pytest

from tableflow import jobs

from .compare import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_artists_within_five_percent(spark, data_root, folder):
    src = str(data_root / folder)
    exact = dict(
        duck(src)
        .sql(
            "SELECT year, count(DISTINCT lower(trim(nfc_normalize(artist)))) FROM songs "
            "WHERE artist IS NOT NULL AND year IS NOT NULL GROUP BY year"
        )
        .fetchall()
    )
    got = {r.year: r.n_artists_est for r in jobs.approx_distinct_artists(spark, src).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * n, (year, got[year], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_popularity_quantiles_within_rank_bounds(spark, data_root, folder):
    src = str(data_root / folder)
    rows = duck(src).sql(
        "SELECT DISTINCT row_number() OVER () AS rid, popularity, "
        "unnest(list_distinct(list_filter(list_transform(string_split(coalesce(genre, ''), ','), "
        "lambda x: lower(trim(x))), lambda x: x <> ''))) AS tag FROM songs WHERE popularity IS NOT NULL"
    ).fetchall()
    values = defaultdict(list)
    for _, p, tag in rows:
        values[tag].append(p)
    got = {r.tag: r for r in jobs.approx_popularity_quantiles(spark, src).collect()}
    assert set(got) == set(values)
    for tag, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[tag].n_rows == n
        for q, v in ((0.5, got[tag].q50), (0.9, got[tag].q90), (0.99, got[tag].q99)):
            at_most = bisect.bisect_right(vs, v)
            below = bisect.bisect_left(vs, v)
            assert v in vs
            assert at_most >= (q - 0.01) * n and below <= (q + 0.01) * n, (tag, q, v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_artists_keep_every_heavy_hitter(spark, data_root, folder):
    src = str(data_root / folder)
    counts = dict(
        duck(src)
        .sql("SELECT lower(trim(nfc_normalize(artist))), count(*) FROM songs WHERE artist IS NOT NULL GROUP BY 1")
        .fetchall()
    )
    total = sum(counts.values())
    got = {r.artist_key: r.n_rows_est for r in jobs.approx_top_artists(spark, src).collect()}
    for key, n in counts.items():
        if n >= 0.01 * total:
            assert key in got
        if n < 0.005 * total:
            assert key not in got
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.001 * total
