"""Known artists that misspelled ones probably stand for.

Each known name is cut into a few pieces. Two edits change at most two of
them, so a name within two edits has all the other pieces, moved by as many
places as characters were added or lost before them. So names are joined on
what is left without two pieces, and only pairs that share such a remainder
are compared. Very long names are cut into three parts, one of which two
edits leave whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalized_key
from ..operators.joins import lookup_join
from ..session import deal

EDITS = 2
LONG = 64  # characters from which on a name is compared by its parts


@cache
def gaps(length: int) -> list[tuple[int, int, int, int]]:
    """Start and end of both gaps, for each way to leave out two pieces of a name of that length.

    Two gaps cover at most ten characters, so few other names agree outside
    them. Names below six characters are only searched for with one edit;
    their second gap is empty.
    """
    if length < 3 * EDITS:
        return [(i, i + 1, length, length) for i in range(length)]
    pieces = max(6, length // 4)
    edges = [i * length // pieces for i in range(pieces + 1)]
    return [(*first, *second) for first, second in combinations(zip(edges, edges[1:]), EDITS)]


def remainders(name: str, length: int, shifts: Sequence[int] = (0,)) -> set[str]:
    """What is left of a name without the gaps of names of that length.

    ``shifts`` are the places by which edits in the first gap may have moved
    what follows it. Two edits in one piece are found by the gaps that are
    neighbours: nothing lies between them.
    """
    moved = len(name) - length
    return {
        f"{length} {a} {c} {name[:a]}{name[b + shift : c + shift]}{name[d + moved :]}"
        for a, b, c, d in gaps(length)
        for shift in shifts
        if abs(moved - shift) <= min(1, d - c)
    }


def thirds(length: int) -> Iterator[tuple[int, int, int]]:
    """Number, start and end of each third of a name of that length."""
    edges = [i * length // (EDITS + 1) for i in range(EDITS + 2)]
    return zip(range(EDITS + 1), edges, edges[1:])


def known_traces(name: str) -> set[str]:
    """What a known name can be found by."""
    found = remainders(name, len(name)) if len(name) < LONG + EDITS else set()
    if len(name) >= LONG - EDITS:
        found |= {f"{len(name)} {i} {name[a:b]}" for i, a, b in thirds(len(name))}
    return found


def asked_traces(name: str) -> set[str]:
    """What finds the known names near this one: a third can have moved by as many places as there are edits."""
    if len(name) < LONG:
        most = min(EDITS, len(name) // 4)
        return set().union(*[remainders(name, n, (-1, 0, 1)) for n in range(len(name) - most, len(name) + most + 1)]) if most else set()
    lengths = range(len(name) - EDITS, len(name) + EDITS + 1)
    moves = range(-EDITS, EDITS + 1)
    return {f"{n} {i} {name[a + m : b + m]}" for n in lengths for i, a, b in thirds(n) for m in moves if a + m >= 0}


def traced(names: DataFrame, column: str, traces) -> DataFrame:
    """``(trace, column)``: a hash for each trace of each name."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            found = [(xxhash.xxh64_intdigest(t) >> 1, name) for name in batch.column(0).to_pylist() for t in traces(name)]
            hashes, held = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.int64()), pa.array(held, pa.string())], names=["trace", column])

    return deal(names.select(column)).mapInArrow(emit, f"trace long, {column} string")


def suggest_artists(songs: DataFrame, received: DataFrame) -> DataFrame:
    """For each received artist that the catalog lacks, the nearest known one within two edits.

    The edits are also at most a quarter of the name's characters. Ties go to
    the artist with more songs rows, then to the smaller name. Names are
    compared without regard to case, surrounding blanks or composition;
    unknown artists without a near one have no row.
    """

    def counted(rows: DataFrame, key: str, n: str) -> DataFrame:
        spelled = rows.where("artist is not null").groupBy("artist").agg(F.count("*").alias("n"))
        return spelled.groupBy(normalized_key(F.col("artist")).alias(key)).agg(F.sum("n").alias(n))

    known = counted(songs, "suggested_key", "n_songs")
    unknown = lookup_join(counted(received, "artist_key", "n_received"), known.select(F.col("suggested_key").alias("artist_key")), "artist_key", "left_anti")
    # Each name has many traces, which take many times their stored size once broadcast: both sides are shuffled.
    pairs = traced(known, "suggested_key", known_traces).join(traced(unknown, "artist_key", asked_traces).hint("merge"), "trace")
    pairs = pairs.select("artist_key", "suggested_key").distinct()
    near = pairs.withColumn("distance", F.levenshtein("artist_key", "suggested_key", EDITS)).where("distance > 0 and 4 * distance <= length(artist_key)")
    best = near.join(known, "suggested_key").groupBy("artist_key").agg(F.min(F.struct("distance", -F.col("n_songs"), "suggested_key")).alias("best"))
    return best.join(unknown, "artist_key").select("artist_key", "best.suggested_key", "best.distance", "n_received")
