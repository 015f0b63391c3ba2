"""The scheduled job: stage sources, load the catalog, run the five queries,
build features and chart data, in that order.

Each stage reads the stored output of the stage before it, so a rerun after
a failure starts from stored data and gives the same outputs. A stage that
raises stops the job before any later stage touches its outputs; so does
staging without a single success, which would empty the catalog.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import configure
from ..sources import landing, tables
from . import catalog_queries, charts, features, loading


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def etl_job(
    spark: SparkSession,
    manifest: DataFrame,
    landing_dir: str,
    folder: str,
    rewrites: dict[str, str] | None = None,
    catalog_table: str | None = None,
    http_timeout: float | None = None,
) -> DataFrame:
    """Run the whole pipeline; one row per output with its row count.

    ``folder`` receives the stage outputs: staging status, catalog table,
    query results, feature table, vocabulary and chart data. Sources behind
    ``http(s)`` are fetched only if ``http_timeout`` is given.
    """
    configure(spark)
    name = catalog_table or f"catalog_{uuid.uuid4().hex[:8]}"
    outputs: dict[str, DataFrame] = {}

    outputs["stage_sources"] = _stored(
        landing.stage_sources(manifest, landing_dir, rewrites, http_timeout=http_timeout), f"{folder}/stage_sources"
    )

    if outputs["stage_sources"].where(F.col("status") == "ok").isEmpty():
        raise RuntimeError("no source could be staged; the catalog stays as it was")

    lines = landing.read_lines(spark, landing_dir)
    catalog, _ = loading.load_catalog(lines, name, f"{folder}/catalog")
    outputs["load_catalog"] = catalog

    results, _ = catalog_queries.run_queries(spark, name)
    for query, result in results.items():
        outputs[query] = _stored(result, f"{folder}/queries/{query}")

    stored_catalog = tables.scan_table(spark, name)
    outputs["prepare_features"] = features.prepare_features(
        stored_catalog, f"{folder}/genre_vocabulary", f"{folder}/features"
    )
    outputs["popularity_histogram"] = _stored(
        charts.popularity_histogram(stored_catalog), f"{folder}/charts/popularity_histogram"
    )
    outputs["dance_energy_grid"] = _stored(
        charts.dance_energy_grid(stored_catalog), f"{folder}/charts/dance_energy_grid"
    )

    sizes = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(out).alias("output"), "n_rows")
        for out, df in outputs.items()
    ]
    summary = sizes[0]
    for part in sizes[1:]:
        summary = summary.unionByName(part)
    return _stored(summary, f"{folder}/summary")
