"""CSV folders: headed export and read-back with Spark's CSV source.

The writer quotes fields holding commas, quotes or line breaks and doubles
inner quotes; null is an empty field and the empty string a quoted empty
field, so both survive a round trip. Leading and trailing blanks are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as headed CSV files in ``folder``, replacing an earlier export."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: T.StructType | None = None, **options: str) -> DataFrame:
    """Read a folder of headed CSV files.

    With a ``schema`` no inference pass runs; without one Spark infers the
    column types from the values. Quoted fields may span lines. An unquoted
    empty field is null and a quoted empty field the empty string: the null
    marker is set to a NUL character, which the writer never emits, so only
    truly empty fields read as null.
    """
    opts = {k: v for k, v in _CSV_OPTIONS.items() if k not in ("emptyValue", "lineSep")}
    opts["multiLine"] = "true"
    opts["nullValue"] = "\u0000"
    opts.update(options)
    reader = spark.read.options(**opts)
    if schema is not None:
        return reader.schema(schema).csv(folder)
    return reader.option("inferSchema", "true").csv(folder)
