"""Ranked lexical search that scores equal bags of words once.

Documents are reduced to the words that the queries ask for. Those with equal
counts of these words and the same length class can't differ in any score, so
each such class is scored once, against all queries, and its documents then
take their places in ascending order of id.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableflow.llm.storage import stored
from tableflow.operators.joins import lookup_join
from tableflow.operators.ranking import top_k_per_group

# Letters and digits stay, A-Z lower-cased; other ASCII characters separate words. Bytes of other characters stay.
WORD_BYTES = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))
BAG = ["bag", "m", "words", "counts"]
# Bytes of query text whose words and scores are held by a task at once.
BLOCK_BYTES = 4_000_000
CELLS = 4_000_000


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def bags(documents: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``(doc_id, n, words, counts)``: the number of all words, and those of the vocabulary by place there."""
    place = {word: i for i, word in enumerate(vocabulary)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, words, counts = [], [], []
            for text in batch.column(1):
                found = words_of(text.as_py())
                known = sorted((place[w], n) for w, n in Counter(found).items() if w in place)
                sizes.append(len(found))
                words.append([w for w, _ in known])
                counts.append([n for _, n in known])
            arrays = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(words, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n", "words", "counts"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return rows.mapInArrow(count, "doc_id long, n long, words array<int>, counts array<int>")


def best_classes(classes: DataFrame, items: list[tuple[int, list[int]]], weights: np.ndarray, k: int) -> DataFrame:
    """``(item_id, bag, first_id, score)``: in each task, the ``k`` best classes of every item, ties to the smaller id."""
    asked = [np.array(words, np.int64) for _, words in items]
    step = max(1, CELLS // max(1, len(weights)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros((3, 0), np.int64) for _ in items]  # scores, smallest ids and bags
        for batch in (b.slice(at, step) for b in batches for at in range(0, b.num_rows, step)):
            bag, first, m, words, counts = batch.columns
            ids = np.stack([first.to_numpy(), bag.to_numpy()])
            row = np.repeat(np.arange(len(batch)), np.diff(words.offsets.to_numpy()))
            word, n = words.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
            parts = np.zeros((len(weights), len(batch)), np.int64)
            parts[word, row] = weights[word] * (1_000_000_000 * n // (1000 * n + 20 * m.to_numpy()[row]))
            for i, wanted in enumerate(asked):
                scores = parts[wanted].sum(axis=0)
                least = best[i][0, -1] if best[i].shape[1] == k else 1
                better = np.flatnonzero(scores >= max(1, least))
                if len(better):
                    rows = np.concatenate([best[i], np.vstack([scores[better], ids[:, better]])], axis=1)
                    best[i] = rows[:, np.lexsort((rows[2], rows[1], -rows[0]))[:k]]
        item = np.repeat(np.arange(len(items)), [b.shape[1] for b in best])
        found = np.concatenate(best, axis=1) if best else np.zeros((3, 0), np.int64)
        columns = [np.array([i for i, _ in items], np.int64)[item] if len(item) else item, found[2], found[1], found[0]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item_id", "bag", "first_id", "score"])

    return classes.select("bag", "first_id", "m", "words", "counts").mapInArrow(score, "item_id long, bag long, first_id long, score long")


def search_block(documents: DataFrame, items: list[tuple[int, set[bytes]]], k: int) -> DataFrame:
    """The best documents of as many items as a task can hold."""
    vocabulary = sorted(set().union(*(words for _, words in items)))
    place = {word: i for i, word in enumerate(vocabulary)}
    found = stored(bags(documents, vocabulary), "bags")
    n_documents, n_words = found.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    length = F.expr(f"100 - 50 + (50 * n * {n_documents}L) div {max(1, n_words)}L")
    found = found.where("size(words) > 0").withColumn("m", length)
    found = found.withColumn("bag", F.xxhash64("m", "words", "counts"))
    classes = stored(found.groupBy(*BAG).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("members")), "bag-classes")
    frequency = np.zeros(len(vocabulary), np.int64)
    for word, n in classes.select(F.explode("words").alias("word"), "members").groupBy("word").agg(F.sum("members")).collect():
        frequency[word] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(df) + 1))) for df in frequency], np.int64)
    asked = [(item, sorted(place[w] for w in words)) for item, words in items]
    classes = classes.where("first_id is not null")
    best = stored(top_k_per_group(best_classes(classes, asked, weights, k), ["item_id"], [F.desc("score"), F.col("first_id"), F.col("bag")], k), "best-classes")
    # Classes of one document are done; of others, the k smallest ids can have a place.
    chosen = best.select("bag", "first_id").distinct()
    large = lookup_join(classes.where("members > 1"), chosen, ["bag", "first_id"])
    members = lookup_join(found.where("doc_id is not null").select("doc_id", *BAG), large.select(*BAG, "first_id"), BAG)
    members = top_k_per_group(members.select("bag", "first_id", "doc_id"), ["bag", "first_id"], [F.col("doc_id")], k).select("bag", "first_id", "doc_id")
    placed = best.drop("rank").join(members, ["bag", "first_id"], "left").select("item_id", F.coalesce("doc_id", "first_id").alias("doc_id"), "score")
    return top_k_per_group(placed, ["item_id"], [F.desc("score"), F.col("doc_id")], k).select("item_id", F.col("rank").cast("int"), "doc_id", "score")


def search(documents: DataFrame, items: DataFrame, *, k: int = 50) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents ``(doc_id, text)`` of each item ``(item_id, text)``.

    Scores add up, over an item's distinct words, the word's rarity times how
    much a document of its length repeats it; only those above 0 count, and
    ties go to the smaller ``doc_id``. Rows that repeat an ``item_id`` are one
    item; rows that repeat a ``doc_id`` are documents of their own. Null texts
    have no words. Documents without an id count in the statistics only.
    Items are read in blocks of bounded size, each against all documents.
    """
    asked = stored(items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text")), "items")
    size = asked.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks, found = max(1, math.ceil(size / BLOCK_BYTES)), None
    for block in range(blocks):
        terms: dict[int, set[bytes]] = {}
        for item, text in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            terms.setdefault(item, set()).update(words_of(bytes(text)))
        part = search_block(documents, sorted((i, words) for i, words in terms.items()), k)
        found = part if found is None else found.unionAll(part)
    return found
