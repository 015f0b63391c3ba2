"""Every job and stage on tables with nulls, repeated rows, clashing names, or no rows at all."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, row string, id long, count int, language string, draw double, part int"


def write(spark, folder, documents, labels, embeddings, pages, benchmark):
    extra = ("x", 1, 2, "y", 0.5, 3)
    spark.createDataFrame([(*d, *extra) for d in documents], DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(embeddings, "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    spark.createDataFrame(pages, "page_id long, url string, html string, again int, payload string").write.parquet(f"{folder}/pages.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string, rank int, words string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    text = "The river and the stone walked under the bright window.\nA second line of this text follows here."
    documents = [
        (1, text, "en", "a", 10),
        (1, text, "en", "a", 10),
        (2, text, None, None, None),
        (3, None, "en", "a", 0),
        (4, "", None, "b", 0),
        (5, " \n\t", "fr", "b", 3),
        (6, "word " * 60_000, "en", "b", 300_000),
        (7, "漢字 и кириллица 😀", "xx", "c", 5),
        (8, "123 456 !!", "en", "c", 5),
        (None, "No id but some text of its own.", "en", "c", 5),
        (-9, "x", "en", "", 1),
    ]
    embeddings = [(0, [1.0, 0.0], 0), (0, [1.0, 0.0], 0), (20, [1.0, 0.1], None), (3, None, 0), (4, [0.0, 0.0], 0), (None, [1.0, 1.0], 0)]
    pages = [(i, url, html, 1, "z") for i, url, html in [(1, None, "a" * 200), (1, None, "a" * 200), (2, "http://x", "a" * 200), (None, "", None), (3, "http://x", "b" * 3_000_000)]]
    benchmark = [(i, body, 1, "z") for i, body in [(1, "river word"), (1, "river word"), (None, "river"), (2, None), (3, "")]]
    return write(spark, tmp_path_factory.mktemp("odd"), documents, [(1, 1, 1), (3, 0, 0), (6, None, None), (8, 0, 0), (99, 0, 1)], embeddings, pages, benchmark)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("empty"), [], [], [], [], [])


def test_stages_keep_columns_and_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, odd)
        assert found.columns == docs.columns
        kept[name] = sorted((r.doc_id for r in found.collect()), key=str)
    assert kept["language_id"].count(1) == 2 and {6, -9} <= set(kept["language_id"]) and not {3, 4, 5, 8} & set(kept["language_id"])
    assert kept["simhash_dedup"].count(1) == 1 and 2 not in kept["simhash_dedup"] and None in kept["simhash_dedup"]
    assert docs.select(F.count("*")).first()[0] == 11
