"""Packing tokenised documents into sequences of a fixed length.

First-fit decreasing puts the longest pieces first, each into the first
sequence that has room. A tournament tree over the free room of the sequences
finds that one in logarithmic time. Randomised groups of documents are packed
independently of each other.
"""

from __future__ import annotations

import base64
import functools
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableflow.llm.storage import stored

END_OF_DOCUMENT = 0
# The split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as \s has it there. The pattern's look-ahead overflows its stack on much longer runs.
GAP, LONGEST_GAP = re.compile(r"[^\S\x1c-\x1f]+"), 100_000
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, draw long"


@functools.lru_cache(maxsize=2)
def encoding(rank_file: str, pattern: str = PATTERN):
    """The byte-level BPE of a rank file, loaded once in each Python process."""
    import tiktoken

    with open(rank_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def token_ids(text: str | None, rank_file: str) -> np.ndarray:
    """A document's ids, closed by the end-of-document id.

    Very long runs of white space are encoded by themselves, cut where the
    pattern cuts them: before their last character, unless the text ends.
    """
    text, ids, at = text or "", [], 0
    for gap in GAP.finditer(text) if len(text) > LONGEST_GAP else ():
        if len(gap[0]) > LONGEST_GAP:
            end = gap.end() - (gap.end() < len(text))
            ids += encoding(rank_file).encode_ordinary(text[at : gap.start()])
            ids += encoding(rank_file, r"(?s).+").encode_ordinary(text[gap.start() : end])
            at = end
    return np.array([*ids, *encoding(rank_file).encode_ordinary(text[at:]), END_OF_DOCUMENT], dtype="<u4")


def cut_pieces(documents: DataFrame, rank_file: str, length: int, seed: int) -> DataFrame:
    """Tokenise every document and cut it into pieces of ``length`` ids and a rest."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids, group = token_ids(text.as_py(), rank_file), int(random.integers(1 << 62))
                for start in range(0, len(ids), length):
                    piece = ids[start : start + length]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids), group))
            columns = list(zip(*rows)) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=[c.split()[0] for c in PIECES.split(", ")])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each piece; no piece is longer than ``capacity``."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # room[i] is the larger one of room[2 * i] and room[2 * i + 1]
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        size, node = int(lengths[piece]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[piece], offsets[piece] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack(documents: DataFrame, rank_file: str, *, length: int = 1024, group_pieces: int = 8192, seed: int = 29) -> DataFrame:
    """Pack the documents ``(doc_id, text)`` into sequences of at most ``length`` ids.

    Returns for each piece its document, start and length there, the CRC-32 of
    its ids as little-endian 32-bit integers, the document's ids in all, and
    its sequence and offset. A null or empty text is the end-of-document id
    alone; repeated rows are packed as documents of their own. Groups are
    drawn for each row, so equal rows don't gather in one group.
    """
    pieces = stored(cut_pieces(documents, rank_file, length, seed), "pieces")
    groups = max(1, round(pieces.count() / group_pieces))

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), length)
        return group.drop(columns=["draw", "group"]).assign(sequence_id=(key[0] << 32) + bins, offset=offsets)

    schema = PIECES.replace("draw long", "sequence_id long, offset long")
    return pieces.withColumn("group", F.pmod("draw", F.lit(groups))).groupBy("group").applyInPandas(place, schema)
