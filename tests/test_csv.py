"""CSV export reads back to exactly the rows written."""

import math

from tableflow.schema import SONG_SCHEMA
from tableflow.session import read_source
from tableflow.sources import csv_files


def _key(row):
    return tuple(("nan",) if isinstance(v, float) and math.isnan(v) else (repr(type(v)), v) for v in row)


def test_catalog_round_trip_is_exact(spark, data_root, tmp_path):
    songs = read_source(spark, str(data_root / "odd"), "songs")
    # Made-up rows for the test: empty strings, blanks, quotes, line breaks, NFD text.
    extra = spark.createDataFrame(
        [
            ("", " lead", None, None, None, None, float("nan"), None, None, None, None, None, None, None, None, None, None, ""),
            ('a "q", b', "x\ny\r\nz", 1, True, 1, 1, 0.1, 0.2, 1, -1.0, 1, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0, "pop, rock "),
            ("Beyonce\u0301", "NA", 2, False, 2, 2, -0.0, 1e-300, 2, 2.0, 0, 1.0, 1.0, 1.0, 1.0, 1.0, 2.0, "null"),
        ],
        SONG_SCHEMA,
    )
    rows = songs.unionByName(extra)
    folder = str(tmp_path / "export")
    csv_files.write_csv(rows, folder)
    back = csv_files.read_csv(spark, folder, SONG_SCHEMA)
    assert sorted(map(_key, back.collect())) == sorted(map(_key, rows.collect()))
    csv_files.write_csv(rows.limit(5), folder)
    assert csv_files.read_csv(spark, folder, SONG_SCHEMA).count() == 5
