"""Physical plans: filters reach the scan, unused columns are pruned, cuts
are top-k, and catalog queries stay in the JVM."""

import contextlib
import io

import pytest

from tableflow import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_year_filter_is_pushed_to_parquet(spark, data_root):
    plan = _plan(jobs.songs_of_year(spark, str(data_root / "sf0.001")))
    assert "EqualTo(year,2000)" in plan.split("PushedFilters:")[1].split("\n")[0]


def test_means_read_only_needed_columns(spark, data_root):
    plan = _plan(jobs.explicit_means(spark, str(data_root / "sf0.001")))
    assert "ReadSchema: struct<explicit:boolean,danceability:double,energy:double>" in plan


def test_display_cut_is_a_top_k(spark, data_root):
    plan = _plan(jobs.top20_popular(spark, str(data_root / "sf0.001")))
    assert "TakeOrderedAndProject" in plan
    assert "GreaterThan(popularity,75)" in plan.split("PushedFilters:")[1].split("\n")[0]


@pytest.mark.parametrize(
    "name",
    ["genre_tag_counts", "artist_catalog_summary", "top_songs_per_year", "dance_energy_grid", "song_versions"],
)
def test_catalog_queries_use_no_python_workers(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_root / "sf0.001")))
    assert "EvalPython" not in plan and "MapInPandas" not in plan


@pytest.mark.parametrize("name", ["quarantine_records", "quarantine_summary", "trace_exports"])
def test_filters_on_parsed_records_split_no_record_again(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_root / "sf0.001")))
    assert 1 <= plan.count("regexp_extract_all") <= 2
