"""Named catalog tables: replace, drop and read.

Tables are stored at an explicit location in shared storage, so a table's
files never depend on the machine-local default warehouse, and dropping a
stale catalog entry cannot collide with leftover files.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import shared_root


def drop_table(spark: SparkSession, name: str) -> None:
    """Remove a table from the catalog; nothing happens when it is absent."""
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name})


def overwrite_table(df: DataFrame, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Store ``df`` as table ``name`` at ``path``, replacing any earlier table.

    The rows are written in full to ``path`` first; only then is the name
    pointed at the new files. With a fresh ``path`` per run, readers see either
    the old table or the new one, and a table can be rebuilt from its own rows. The stored table is returned, so
    callers read what was written rather than recomputing the input plan. A
    transactional format such as Delta can be passed as ``fmt`` where installed.
    """
    df.write.format(fmt).mode("overwrite").save(path)
    return point_table(df.sparkSession, name, path, fmt)


def point_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """Make ``name`` the table of the files at ``path``, instead of any earlier table.

    A table with the same columns moves to the new files in one statement, so
    it can be queried all the time. Where columns changed, the name is free for
    a moment between the old table and the new one.
    """
    if schema is None:
        schema = spark.read.format(fmt).load(path).schema
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "EXTERNAL" and _same_columns(spark.table(name).schema, schema):
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE IDENTIFIER(:name) SET LOCATION '{location}'", args={"name": name})
        spark.catalog.refreshTable(name)
    else:
        drop_table(spark, name)
        spark.catalog.createTable(name, path=path, source=fmt, schema=schema)
    return spark.table(name)


def _same_columns(a: StructType, b: StructType) -> bool:
    return [(f.name, f.dataType) for f in a] == [(f.name, f.dataType) for f in b]


def _versions(spark: SparkSession, name: str) -> str:
    return f"{shared_root(spark)}/tableflow/published/{name}"


def publish(spark: SparkSession, name: str, path: str) -> None:
    """Record ``path`` as the newest version of the result ``name``.

    Sessions that share ``spark.checkpoint.dir`` find it with ``published``.
    Each version is a folder of its own, so that jobs can publish at once.
    """
    version = spark.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("published_at"))
    version.write.parquet(f"{_versions(spark, name)}/{uuid.uuid4().hex}")


def published(spark: SparkSession, name: str) -> str:
    """Where the newest version of the result ``name`` is stored."""
    versions = spark.read.schema("path string, published_at timestamp").parquet(f"{_versions(spark, name)}/*")
    return versions.orderBy(F.desc("published_at"), "path").first()["path"]


_RELEASE = "tables map<string,array<string>>, schemas map<string,string>, published_at timestamp"


def release(spark: SparkSession, name: str, tables: dict[str, list[str]], schemas: dict[str, StructType]) -> dict[str, DataFrame]:
    """Publish several tables at once, each made of one or more Parquet folders.

    The release is one record. Until it is written, ``open_release`` finds the
    release before it, so tables that change together are never seen apart,
    however a job ends. Folders of an earlier release can be part of a new one:
    adding rows to a large table doesn't write it again.
    """
    texts = {table: schemas[table].json() for table in tables}
    record = spark.createDataFrame([(tables, texts)], "tables map<string,array<string>>, schemas map<string,string>")
    record.coalesce(1).withColumn("published_at", F.current_timestamp()).write.parquet(f"{_versions(spark, name)}/{uuid.uuid4().hex}")
    return open_release(spark, name)


def released(spark: SparkSession, name: str) -> dict[str, list[str]]:
    """The folders of each table in the newest release."""
    return _newest_release(spark, name)["tables"]


def released_if_any(spark: SparkSession, name: str) -> dict[str, list[str]]:
    """The folders of each table in the newest release; none before the first."""
    try:
        return released(spark, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}


def releases(spark: SparkSession, name: str) -> list[dict[str, list[str]]]:
    """The folders of each table in every release so far; one record for each."""
    records = spark.read.schema(_RELEASE).parquet(f"{_versions(spark, name)}/*")
    return [record["tables"] for record in records.select("tables").collect()]


def _newest_release(spark: SparkSession, name: str):
    records = spark.read.schema(_RELEASE).parquet(f"{_versions(spark, name)}/*")
    return records.orderBy(F.desc("published_at")).first()


def open_release(spark: SparkSession, name: str) -> dict[str, DataFrame]:
    """The tables of the newest release, which this session can then query by name."""
    newest = _newest_release(spark, name)
    found = {}
    for table, folders in newest["tables"].items():
        schema = StructType.fromJson(json.loads(newest["schemas"][table]))
        found[table] = spark.read.schema(schema).parquet(*folders)
        found[table].createOrReplaceTempView(table)
    return found


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Every column of a stored table."""
    return spark.table(name)
