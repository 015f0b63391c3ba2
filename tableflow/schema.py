"""Column layout of the song catalog and of the landed export lines."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 catalog columns, in export order, with their Spark SQL types.
SONG_FIELDS: list[tuple[str, str]] = [
    ("artist", "string"),
    ("song", "string"),
    ("duration_ms", "int"),
    ("explicit", "boolean"),
    ("year", "int"),
    ("popularity", "int"),
    ("danceability", "double"),
    ("energy", "double"),
    ("key", "int"),
    ("loudness", "double"),
    ("mode", "int"),
    ("speechiness", "double"),
    ("acousticness", "double"),
    ("instrumentalness", "double"),
    ("liveness", "double"),
    ("valence", "double"),
    ("tempo", "double"),
    ("genre", "string"),
]

SONG_COLUMNS: list[str] = [name for name, _ in SONG_FIELDS]

_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
}

SONG_SCHEMA = T.StructType([T.StructField(n, _TYPES[t], True) for n, t in SONG_FIELDS])

# Measures that describe the sound of a track; all are doubles.
AUDIO_MEASURES: list[str] = [
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
]

# One row per line of a landed export file.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("text", T.StringType(), False),
    ]
)


def spark_type(name: str) -> T.DataType:
    """Spark type for one of the short type names used in SONG_FIELDS."""
    return _TYPES[name]
