"""Jobs whose results follow from other jobs or from one column at a time."""

from collections import defaultdict

import numpy as np
import pytest

from tableflow import jobs
from tableflow.schema import AUDIO_MEASURES
from tableflow.session import read_source


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quarantine_summary_counts_the_quarantine(spark, data_root, folder):
    source = str(data_root / folder)
    lines = defaultdict(list)
    for r in jobs.quarantine_records(spark, source).collect():
        lines[r.file_name, r.reason].append(r.line_no)
    found = {(r.file_name, r.reason): (r.n_records, r.first_line_no) for r in jobs.quarantine_summary(spark, source).collect()}
    assert found == {k: (len(v), min(v)) for k, v in lines.items()} and found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exported_vectors_are_the_encoded_genres(spark, data_root, folder):
    source = str(data_root / folder)
    index = {r.genre: r.genre_index for r in jobs.index_genres(spark, source, vocabulary="exported").collect()}
    rows = jobs.export_feature_arrays(spark, source).collect()
    songs = read_source(spark, source, "songs").select("artist", "song", "genre").collect()
    hot = lambda i: [float(i == n) for n in range(len(index))]
    expected = [(r.artist, r.song, i := index.get(r.genre, float(len(index))), hot(i)) for r in songs]
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, expected))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_histograms_of_all_measures_match_numpy(spark, data_root, folder):
    source = str(data_root / folder)
    songs = read_source(spark, source, "songs").select("popularity", *AUDIO_MEASURES).toPandas()
    found = defaultdict(dict)
    for r in jobs.audio_feature_histograms(spark, source).collect():
        found[r.feature][r["bin"]] = r["n"]
    assert set(found) == {"popularity", *AUDIO_MEASURES}
    for name, bins in found.items():
        values = songs[name].astype(float)
        counts, _ = np.histogram(values[np.isfinite(values)], bins=20)
        assert [bins[b] for b in sorted(bins)] == counts.tolist()
