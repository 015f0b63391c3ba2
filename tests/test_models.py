"""Vocabulary growth, the popularity model, kinds of sound and similar songs against exact versions."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tableflow import jobs
from tableflow.plans import features
from tableflow.schema import SONG_COLUMNS, SONG_SCHEMA
from tableflow.session import read_source
from tableflow.sources import tables

RECEIVED = "received_at"


def made_up_songs(spark, rows):
    """Catalog rows with these values and nulls elsewhere."""
    return spark.createDataFrame([tuple(r.get(c) for c in SONG_COLUMNS) for r in rows], SONG_SCHEMA)


# --- vocabulary -------------------------------------------------------------


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_new_genres_follow_the_saved_ones(spark, data_root, folder):
    source = str(data_root / folder)
    saved = {r.genre: r.genre_index for r in jobs.index_genres(spark, source, vocabulary="growing").collect()}
    counts = Counter(r.genre for r in read_source(spark, source, "incoming_songs").collect() if r.genre)
    new = sorted(set(counts) - set(saved), key=lambda g: (-counts[g], g))
    indices = saved | {g: float(len(saved) + i) for i, g in enumerate(new)}
    early = jobs.encode_incoming(spark, source, vocabulary="growing").where("hot_position > 0").select("genre", "genre_index").distinct().collect()
    for first in (True, False):  # the second time, nothing is new
        found = jobs.extend_genre_vocabulary(spark, source, vocabulary="growing").collect()
        assert sorted(map(tuple, found)) == sorted((g, i, first and g in new, counts[g]) for g, i in indices.items())
    assert new and all(indices[r.genre] == r.genre_index for r in early)
    path = tables.published(spark, "growing")
    fit = features.load_vocabulary(spark, path, ["genre"], one_hot=["genre"])
    encoded = fit.apply(spark.createDataFrame([(new[0],), (None,)], "genre string")).collect()
    assert {r.genre: (r.genre_encoded.size, list(r.genre_encoded.indices)) for r in encoded} == {new[0]: (len(indices), [len(saved)]), None: (len(indices), [])}


# --- popularity -------------------------------------------------------------


# --- sound ------------------------------------------------------------------


def scaled(rows, scales):
    clean = lambda v: 0.0 if v is None or math.isnan(v) or math.isinf(v) else v
    return np.array([[clean(r[m]) / sd for m, sd in scales.items()] for r in rows])
