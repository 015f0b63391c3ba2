"""Published versions of the catalog: the last few stay, and each can become the current one again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import lookup_join
from ..operators.relational import add_row_id
from ..schema import SONG_COLUMNS
from ..session import run_dir
from ..sources import export_files, tables
from ..sources.landing import storage_at
from .loading import records_of

ABOUT = "refresh_id long, published_at timestamp, n_files long"


class CatalogVersions:
    """The last ``keep`` versions of the catalog ``name``, each in a folder of its own.

    ``<name>`` leads to the current version and ``<name>_v<refresh_id>`` to each
    kept one, also in later sessions once they call ``open``. Which versions
    there are is one published record, so a job that stops early changes
    nothing. No folder is written twice: whoever reads a kept version isn't
    disturbed by a refresh.

    Files of versions that are no longer kept are removed if this object wrote
    them. Those of earlier processes are listed by ``left_over`` for the owner
    of the storage.
    """

    def __init__(self, spark: SparkSession, name: str, keep: int = 5):
        self.spark, self.name, self.keep = spark, name, keep
        self._made: set[str] = set()

    def view(self, refresh_id: int) -> str:
        """The name of one version."""
        return f"{self.name}_v{refresh_id}"

    def follow(self, lines: DataFrame, refreshes: DataFrame) -> None:
        """Store the versions of the last runs in the log that aren't stored yet.

        A run with ``replaced_at`` published the files that had landed before it
        started. The last to be published becomes current. Without new runs
        nothing changes.
        """
        kept = self._released()
        runs = (
            refreshes.where("replaced_at is not null")
            .orderBy(F.desc("replaced_at"), F.desc("refresh_id"))
            .limit(self.keep)
            .select("refresh_id", F.unix_micros("started_at").alias("started"), F.unix_micros("replaced_at").alias("replaced"))
            .collect()
        )
        new = [run for run in runs if self.view(run.refresh_id) not in kept]
        if not new:
            return
        folder = run_dir(self.spark, f"{self.name}-versions")
        self._write(lines, new, folder)
        stored = {run.refresh_id: f"{folder}/{run.refresh_id}" for run in new}
        self._made |= set(stored.values())
        for run in runs:
            if run.refresh_id not in stored:
                stored[run.refresh_id] = kept[self.view(run.refresh_id)][0].removesuffix("/rows")
        self._release(stored, current=runs[0].refresh_id)
        self._remove_unused(set(stored.values()))

    def _write(self, lines: DataFrame, runs: list[Row], folder: str) -> None:
        """Parse the files once, then write the part that each run had seen."""
        landed = lines.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
        staged = run_dir(self.spark, f"{self.name}-staged")
        landed.write.parquet(f"{staged}/files")
        files = self.spark.read.parquet(f"{staged}/files")
        add_row_id(lookup_join(export_files.parse_lenient(*records_of(lines)), files, "file_name")).write.parquet(f"{staged}/records")
        records = self.spark.read.parquet(f"{staged}/records")
        for run in runs:
            seen = F.col("landed_at") < F.timestamp_micros(F.lit(run.started))
            records.where(seen).select(*SONG_COLUMNS, "id").write.parquet(f"{folder}/{run.refresh_id}/rows")
            about = files.where(seen).agg(F.count("*").alias("n_files"))
            about.select(
                F.lit(run.refresh_id).cast("long").alias("refresh_id"), F.timestamp_micros(F.lit(run.replaced)).alias("published_at"), "n_files"
            ).write.parquet(f"{folder}/{run.refresh_id}/about")
        _remove(staged)

    def _release(self, folders: dict[int, str], current: int) -> None:
        parts = {self.view(i): [f"{folder}/rows"] for i, folder in folders.items()}
        parts[self.name] = [f"{folders[current]}/rows"]
        parts[f"{self.name}_versions"] = [f"{folder}/about" for folder in folders.values()]
        tables.release(self.spark, self.name, parts, {table: self.spark.read.parquet(paths[0]).schema for table, paths in parts.items()})

    def _released(self) -> dict[str, list[str]]:
        return tables.released_if_any(self.spark, self.name)

    def _remove_unused(self, used: set[str]) -> None:
        for folder in self._made - used:
            _remove(folder)
        self._made &= used

    def make_current(self, refresh_id: int) -> None:
        """Undo a bad refresh: let the catalog's name lead to a kept version."""
        kept = self._released()
        if self.view(refresh_id) not in kept:
            raise ValueError(f"version {refresh_id} of {self.name} isn't kept")
        kept[self.name] = kept[self.view(refresh_id)]
        tables.release(self.spark, self.name, kept, {table: self.spark.read.parquet(paths[0]).schema for table, paths in kept.items()})

    def open(self) -> dict[str, DataFrame]:
        """The kept versions by name, which this session can then query."""
        return tables.open_release(self.spark, self.name) if self._released() else {}

    def describe(self) -> DataFrame:
        """``(refresh_id, published_at, is_current, n_files, n_rows)``, counted in the stored versions."""
        kept, opened = self._released(), self.open()
        found = self.spark.createDataFrame([], f"{ABOUT}, is_current boolean, n_rows long")
        for path in kept.get(f"{self.name}_versions", []):
            rows = f"{path.removesuffix('/about')}/rows"
            view = next(table for table, paths in kept.items() if paths == [rows] and table != self.name)
            about = self.spark.read.schema(ABOUT).parquet(path).withColumn("is_current", F.lit(kept[self.name] == [rows]))
            found = found.unionByName(about.join(F.broadcast(opened[view].agg(F.count("*").alias("n_rows")))))
        return found.select("refresh_id", "published_at", "is_current", "n_files", "n_rows")

    def left_over(self) -> list[str]:
        """Folders of versions that aren't kept any more and that an earlier process wrote."""
        named = {path for record in tables.releases(self.spark, self.name) for paths in record.values() for path in paths if path.endswith("/rows")}
        used = {path for paths in self._released().values() for path in paths}
        folders = sorted(path.removesuffix("/rows") for path in named - used)
        return [folder for folder in folders if storage_at(folder)[0].get_file_info(storage_at(folder)[1]).type.name == "Directory"]


def _remove(folder: str) -> None:
    """Remove a folder that this process wrote."""
    storage, path = storage_at(folder)
    storage.delete_dir(path)
