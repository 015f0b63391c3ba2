"""Near-duplicate texts by SimHash fingerprints and pivot distance tables.

A fingerprint keeps, bit by bit, the majority of the hashes of a text's word
shingles. Fingerprints are compared within groups that share enough bits for
no link to be missed. There, a table of distances to reference fingerprints
discards pairs: two fingerprints within a distance of each other can't differ
by more in their distance to any reference.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableflow.llm.graph import connected_components, smallest_labels
from tableflow.llm.storage import stored

SEED = 42
BLOCKS = 6
REFERENCES = np.random.default_rng(5).integers(0, 1 << 64, size=16, dtype=np.uint64)
# The most members of a group that one task compares with as many others.
TILE = 2048


def majority(hashes: Iterator[int], step: int = 65536) -> int:
    """The bits set in over half of the 64-bit hashes."""
    total, set_ = 0, np.zeros(64, np.int64)
    while part := list(itertools.islice(hashes, step)):
        bits = np.unpackbits(np.array(part, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_ += bits.sum(axis=0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(2 * set_ > total, bitorder="little").view("<u8")[0])


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """SimHash of a text's shingles of ``words`` words, repeats included.

    A-Z are lower-cased and words lie between ASCII white space. A text with
    fewer words is one shingle; without any its fingerprint is 0.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    shingles = zip(*(tokens[i:] for i in range(words))) if len(tokens) >= words else [tokens]
    return majority(xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles)


def fingerprints(documents: DataFrame, words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)``, the fingerprint as a signed long."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(digest, "doc_id long, fingerprint long")


def masks(distance: int, blocks: int = BLOCKS) -> list[int]:
    """Bit masks of which two fingerprints within ``distance`` bits share at least one.

    The bits are cut into blocks. Differing bits touch ``distance`` blocks at
    most, so some choice of the other blocks is equal.
    """
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in itertools.pairwise(edges)]
    return [sum(chosen) for chosen in itertools.combinations(parts, blocks - distance)]


def shared_bits(nodes: DataFrame, distance: int, tile: int = TILE) -> DataFrame:
    """``(bucket, node, fingerprint)``: every two nodes that share a mask's bits meet in a bucket.

    Nodes alone with their bits are left out. The nodes of a large group are
    dealt into tiles, and each two tiles meet in a bucket of their own, so no
    bucket holds over two tiles or so.
    """
    signed = [m - (1 << 64) if m >> 63 else m for m in masks(distance)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    keyed = nodes.select("node", "fingerprint", F.explode(keys).alias("key"))
    groups = keyed.groupBy("key").count().where("count > 1")
    tiles = F.ceil(F.col("count") / tile).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other)))
    return keyed.join(groups, "key").withColumn("tiles", tiles).select(F.explode(pairs).alias("bucket"), "node", "fingerprint")


def links_within(buckets: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """The first row that each row is linked to, directly or not; rows are sorted by bucket."""
    table = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
    label = np.arange(len(prints))
    left, right, waiting = [label], [label], 0
    rows = np.arange(len(prints) - 1)
    for apart in range(1, len(prints)):
        rows = rows[: np.searchsorted(rows, len(prints) - apart)]
        rows = rows[buckets[rows] == buckets[rows + apart]]
        if not len(rows):
            break
        near = rows
        for reference in table.T:
            near = near[np.abs(reference[near] - reference[near + apart]) <= distance]
        near = near[np.bitwise_count(prints[near] ^ prints[near + apart]) <= distance]
        left.append(near)
        right.append(near + apart)
        waiting += len(near)
        if waiting > 1_000_000:
            label, waiting = smallest_labels(np.concatenate(left), np.concatenate(right), len(prints)), 0
            left, right = [label], [np.arange(len(prints))]
    return smallest_labels(np.concatenate(left), np.concatenate(right), len(prints))


def verified_links(buckets: DataFrame, distance: int) -> DataFrame:
    """``(a, b)``: links that connect whatever is linked within each bucket."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = pa.table({"bucket": pa.array([], pa.int64()), "node": pa.array([], pa.int64()), "fingerprint": pa.array([], pa.int64())})
        for batch in itertools.chain(batches, [None]):
            rows = pa.concat_tables([rest, pa.table(batch.columns, names=rest.column_names)]) if batch else rest
            bucket = rows["bucket"].to_numpy()
            whole = len(rows) if batch is None else int(np.searchsorted(bucket, bucket[-1])) if len(rows) else 0
            rest, rows = rows.slice(whole), rows.slice(0, whole)
            if len(rows):
                node = rows["node"].to_numpy()
                first = links_within(bucket[:whole], rows["fingerprint"].to_numpy().view(np.uint64), distance)
                linked = first != np.arange(whole)
                yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[first[linked]])], names=["a", "b"])

    return buckets.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(link, "a long, b long")


def near_duplicates(documents: DataFrame, *, words: int = 3, distance: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``(doc_id, text)``.

    Texts whose fingerprints differ in ``distance`` bits at most are linked,
    and a component's id is its smallest ``doc_id``. Equal fingerprints are
    compared once, however many documents have them. Null and empty texts
    have the fingerprint 0 and are linked like any other. A null ``doc_id``
    takes part but names no component, unless all of its texts have none.
    """
    prints = stored(fingerprints(documents, words), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    components = connected_components(verified_links(shared_bits(nodes.where("node is not null"), distance), distance))
    named = nodes.join(components, "node", "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(named, prints["fingerprint"] == named["print"]).drop("print")


def first_of_each(documents: DataFrame, *, words: int = 3, distance: int = 3) -> DataFrame:
    """The document with the smallest id of each component, once; rows without an id stay.

    Only ids that go or come more than once are looked up, so most texts stay
    where they are as long as those ids fit in a broadcast.
    """
    found = near_duplicates(documents, words=words, distance=distance).where("doc_id is not null")
    found = found.groupBy(F.col("doc_id").alias("id"), (F.col("doc_id") == F.col("component_id")).alias("first")).agg(F.count("*").alias("times"))
    treated = stored(found.where("not first or times > 1"), "treated-documents")
    rows = documents.select(F.col("doc_id").alias("at"), F.struct("*").alias("row")).join(treated, F.col("at") == F.col("id"), "left")
    repeated = rows.where("first").groupBy("at").agg(F.first("row").alias("row"))
    return rows.where("id is null").select("row.*").unionAll(repeated.select("row.*"))
