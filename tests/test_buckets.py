"""Merges into a bucketed catalog write only the buckets of the received songs."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tableflow.plans import buckets
from tableflow.plans.quality import upsert_songs
from tableflow.session import read_source
from tableflow.sources import tables


def rows_of(df):
    return sorted(map(repr, df.select(*buckets.COLUMNS).collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merge_equals_one_over_the_whole_table(spark, data_root, tmp_path, folder):
    source = str(data_root / folder)
    songs, received = (read_source(spark, source, t) for t in ("songs", "incoming_songs"))
    buckets.store_catalog(songs, str(tmp_path / "v0"), "merged_whole", 8)
    merged = buckets.merge_received(spark, received, str(tmp_path / "v1"), "merged_whole")
    assert rows_of(merged) == rows_of(upsert_songs(songs, received))
    again = buckets.merge_received(spark, received, str(tmp_path / "v2"), "merged_whole")
    assert rows_of(again) == rows_of(merged) == rows_of(spark.table("merged_whole"))


def test_other_buckets_stay_as_they_are(spark, data_root, tmp_path):
    source = str(data_root / "sf0.001")
    songs, received = (read_source(spark, source, t) for t in ("songs", "incoming_songs"))
    before = buckets.store_catalog(songs, str(tmp_path / "v0"), "merged_few", 16)
    old = rows_of(before)
    files = {p: (p.stat().st_mtime_ns, p.read_bytes()) for p in Path(tmp_path / "v0").rglob("*.parquet")}
    named = received.where("artist is not null and song is not null").orderBy("received_at", "artist", "song")
    few = spark.createDataFrame(named.limit(2).collect(), received.schema)
    merged = buckets.merge_received(spark, few, str(tmp_path / "v1"), "merged_few")
    touched = {r[0] for r in few.select(buckets.bucket_of(16)).collect()}
    assert {int(p.name.partition("=")[2]) for p in (tmp_path / "v1").glob("bucket=*")} == touched
    assert files == {p: (p.stat().st_mtime_ns, p.read_bytes()) for p in Path(tmp_path / "v0").rglob("*.parquet")}
    kept = [f for f in tables.released(spark, "merged_few")["merged_few"] if "/v0/bucket=" in f]
    assert len(kept) >= 16 - 2 and not {int(f.rpartition("=")[2]) for f in kept} & touched
    assert rows_of(merged) == rows_of(upsert_songs(songs, few)) and rows_of(before) == old
    nothing = buckets.merge_received(spark, few.where(F.lit(False)), str(tmp_path / "v2"), "merged_few")
    assert rows_of(nothing) == rows_of(merged)
