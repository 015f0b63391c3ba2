"""Loading export files whose columns and types only the files themselves tell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import lookup_join
from ..operators.relational import add_row_id
from ..schema import SONG_COLUMNS
from ..sources import export_files as ef
from ..sources import tables
from .loading import records_of
from .quality import column_profile


def headed_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(header, fields)`` of every record in files with a full header, and the names in any such header."""
    records, marked = records_of(lines)
    headers = marked.where("line_no = 1").select("file_name", ef.header_names(F.col("first_line")).alias("header"))
    headers = headers.where(ef.has_all(F.col("header"), SONG_COLUMNS))
    fields = lookup_join(records.where("record_line <> 1"), headers, "file_name").select("header", ef.split_fields(F.col("text")).alias("fields"))
    return fields, headers.select(F.explode("header").alias("column_name")).distinct()


def column_types(records: DataFrame, names: DataFrame) -> DataFrame:
    """``(column_name, data_type)``: the narrowest type that every value of a column has.

    Tried are int, bigint, double and boolean; anything else, and a column
    without values, is a string. Values are tested where they are read, and
    only one verdict for each column and task is shuffled.
    """
    fields = records.select("header", F.posexplode("fields").alias("pos", "value")).where((F.col("pos") < F.size("header")) & (F.col("value") != ""))
    value = F.col("value")
    integer = value.rlike(ef._INT)
    tests = {
        "int": integer & value.try_cast("int").isNotNull(),
        "bigint": integer & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(ef._DOUBLE),
        "boolean": F.lower(value).isin("true", "false"),
    }
    named = fields.select(F.element_at("header", F.col("pos") + 1).alias("column_name"), *[test.alias(kind) for kind, test in tests.items()])
    verdicts = named.groupBy("column_name").agg(*[F.bool_and(kind).alias(kind) for kind in tests])
    kind = F.coalesce(*[F.when(F.col(k), F.lit(k)) for k in tests], F.lit("string"))
    return names.join(verdicts, "column_name", "left").select("column_name", kind.alias("data_type"))


def infer_catalog_schema(lines: DataFrame) -> DataFrame:
    """Type of every header column from the text values of the headed files."""
    return column_types(*headed_records(lines))


def _typed(value: Column, kind: str) -> Column:
    """A value of a column of that type; the empty string is missing."""
    value = F.when(value != "", value)
    return F.lower(value) == "true" if kind == "boolean" else value.try_cast(kind)


def load_inferred(lines: DataFrame, table: str, folder: str) -> DataFrame:
    """Replace ``table`` by all headed records, with names and types from the files, and a unique ``id``.

    Records are split once and stored; types and then values are taken from
    there. Fields that a record or its file lacks are null and surplus ones
    are dropped. Of columns that one header names twice the first counts.
    """
    spark = lines.sparkSession
    records, names = headed_records(lines)
    records.write.parquet(f"{folder}/fields")
    stored = spark.read.schema(records.schema).parquet(f"{folder}/fields")
    types = {r.column_name: r.data_type for r in column_types(stored, names).collect()}  # one row for each column
    order = [*SONG_COLUMNS, *sorted(set(types) - set(SONG_COLUMNS))]
    place = lambda name: F.array_position("header", F.lit(name)).cast("int") - 1
    values = [_typed(F.when(place(n) >= 0, F.get("fields", place(n))), types[n]).alias(n) for n in order if n in types]
    return tables.overwrite_table(add_row_id(stored.select(*values)), table, f"{folder}/catalog")


def describe_inferred(stored: DataFrame) -> DataFrame:
    """Type, rows, nulls and distinct values of each column but the row id."""
    return column_profile(stored.drop("id")).select("column_name", "data_type", "n_rows", "n_null", "n_distinct")

