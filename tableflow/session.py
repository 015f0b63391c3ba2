"""Session settings and shared storage locations.

Jobs write tables, vocabularies and stream checkpoints under the shared
folder that the cluster names in ``spark.checkpoint.dir``. That folder is
visible to every executor, so work written there survives the loss of an
executor, and reading it back cuts long lineages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings the jobs rely on: adaptive execution coalesces small shuffles,
# splits skewed partitions and turns joins whose measured side is small
# into broadcast joins at run time. Constraint propagation is off because
# the record parser's wide projections (a typed value and a check per
# catalog column) make the optimizer's constraint sets grow combinatorially
# once they meet a join; the filters it would infer are written explicitly.
# The JVM doesn't compile methods of more than 8000 bytes, so Spark falls back
# to smaller ones where the parser's would be larger.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the adaptive-execution settings the jobs are planned around."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session, falling back to the checkpoint
    folder set on the SparkContext; the library never invents a
    machine-local folder, so one of them must be present.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at storage shared by all executors"
        )
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """The path of a new, unique folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/tableflow/{name}-{uuid.uuid4().hex[:12]}"


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one Parquet table of a source folder, ``<source_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


# Tasks for each split of the input when it is spread: heavy work on the rows
# of a full split would take one task minutes.
TASKS_PER_SPLIT = 4


def spread(df: DataFrame, source: DataFrame | None = None, *keys: str) -> DataFrame:
    """Deal the rows of ``df`` evenly over all cores, and over more tasks the larger its input is.

    The input is ``source`` if given, for rows that joins derive from it. With
    ``keys`` that hardly repeat, rows are dealt by them, which spares the task
    that reads them a sort.

    Splits don't tell where the rows are: a row group of a Parquet file is
    read whole by one task, and the file's other splits are empty.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = (df if source is None else source).rdd.getNumPartitions()
    return df.repartition(max(cores, TASKS_PER_SPLIT * splits), *keys)


def deal(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows over as many partitions as shuffles have, by ``keys`` if any.

    Adaptive execution merges partitions of few bytes unless their number was
    asked for. Where each row stands for much work, few tasks would be left.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the copy.

    A reliable checkpoint is written to shared storage, so losing an
    executor afterwards does not force a recomputation of the lineage.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_root(spark)}/rdd-checkpoints")
    return df.checkpoint(eager=True)
