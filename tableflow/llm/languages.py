"""Language identification by cross-parsing.

A suffix automaton of a language's sample text tells how far a text can be
read on as a part of the sample. Reading each text so, phrase by phrase,
measures how foreign it is: the language that needs the fewest phrases,
weighed by the information that a phrase carries, wins.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BREAK, UNKNOWN = 0, 1  # codes of what isn't a letter, and of letters that no sample has
UNDETERMINED = "und"
# Bits that a text may cost for names, codes and the like before it counts as foreign.
SPARE_BITS = 200


@functools.lru_cache(maxsize=1)
def lower_letters() -> np.ndarray:
    """For each code point the code point of its lower case, or 0 if it is no letter."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)], dtype=np.uint32)


def points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts exactly the parts of ``symbols``."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = moves[state][symbol]
            if length[target] > length[state] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = copy
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = copy
                    state = link[state]
                target = copy
            link[new] = target
        last = new
    return moves


@dataclass(frozen=True)
class LanguageModel:
    """The automata of all languages in one table.

    A cell holds twice the next state's row, plus 1 where a new phrase begins:
    at the first symbol, and wherever the sample can't be read on.
    """

    languages: list[str]
    alphabet: np.ndarray  # sorted code points; their codes start at 2
    table: np.ndarray
    roots: np.ndarray
    phrase_bits: np.ndarray

    def codes(self, text: np.ndarray) -> np.ndarray:
        letters = lower_letters()[text]
        at = np.searchsorted(self.alphabet, letters).clip(max=len(self.alphabet) - 1)
        return np.where(letters == 0, BREAK, np.where(self.alphabet[at] == letters, at + 2, UNKNOWN))


def build(samples: dict[str, str]) -> LanguageModel:
    """Make the model of sample texts by language."""
    languages = sorted(samples)
    letters = [lower_letters()[points(samples[name])] for name in languages]
    alphabet = np.unique(np.concatenate([x[x > 0] for x in letters] or [np.zeros(0, np.uint32)]))
    width, tables, roots, bits, base = len(alphabet) + 2, [], [], [], 0
    for text in letters:
        codes = np.where(text == 0, BREAK, np.searchsorted(alphabet, text) + 2)
        moves = suffix_automaton(codes[(codes > 0) | (np.r_[1, codes[:-1]] > 0)].tolist())
        table = np.full((len(moves), width), -1, dtype=np.int64)
        for state, move in enumerate(moves):
            table[state, list(move)] = list(move.values())
        begin = np.maximum(table[0], 0)
        table = np.where(table >= 0, 2 * (base + table * width), 2 * (base + begin * width) + 1)
        table[0] |= 1
        tables.append(table.ravel().astype(np.int32))
        roots.append(base)
        bits.append(np.log2(max(2, len(text))))
        base += table.size
    return LanguageModel(languages, alphabet, np.concatenate(tables or [np.zeros(0, np.int32)]), np.array(roots), np.array(bits))


def draw(labelled: DataFrame, place: Column, rows: int) -> DataFrame | None:
    """About ``rows`` texts of each language, by the hash ``place``; None if no text has a language."""
    labelled = labelled.where("text is not null and lang is not null")
    shares = {r.lang: min(1.0, 1.2 * rows / r["count"]) for r in labelled.groupBy("lang").count().collect()}
    if not shares:
        return None
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    return labelled.where(F.pmod(place, F.lit(1_000_000)) < share * 1_000_000)


def middle_of(text: str, characters: int) -> Column:
    """Where the ``characters`` characters in the middle of a text begin, from 1."""
    return F.greatest(F.lit(1), F.floor((F.length(text) - characters) / 2).cast("int"))


def fit(labelled: DataFrame, key: str, *, rows: int = 250, characters: int = 150) -> LanguageModel:
    """Learn from a bounded sample of ``(key, text, lang)``.

    Of each language about ``rows`` texts are drawn by a hash of the key, and
    each gives ``characters`` characters from its middle. Null texts and
    languages teach nothing.
    """
    drawn = draw(labelled, F.xxhash64(key), rows)
    if drawn is None:
        return build({})
    middle = middle_of("text", characters)
    samples: dict[str, list[str]] = {}
    for row in drawn.select("lang", F.substring(F.col("text"), middle, F.lit(characters)).alias("part")).orderBy(F.xxhash64(key), "part").collect():
        samples.setdefault(row.lang, []).append(row.part)
    return build({name: "\n".join(parts[:rows]) for name, parts in samples.items()})


def parse(texts: list[str], model: LanguageModel, stretch: int = 512) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases by language and text, and the letters and known letters of each text.

    Texts are read side by side in stretches of ``stretch`` symbols, each of
    which begins a new phrase in every language.
    """
    of = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    codes = model.codes(points("".join(texts)))
    letters = np.bincount(of[codes > BREAK], minlength=len(texts))
    known = np.bincount(of[codes > UNKNOWN], minlength=len(texts))
    first = np.r_[True, of[1:] != of[:-1]] if len(of) else np.zeros(0, bool)
    keep = (codes > BREAK) | (np.r_[BREAK, codes[:-1]][: len(codes)] > BREAK) & ~first
    codes, sizes = codes[keep], np.bincount(of[keep], minlength=len(texts))
    lanes = -(-sizes // stretch)
    lane_text = np.repeat(np.arange(len(texts)), lanes)
    place = np.arange(len(lane_text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    start = np.repeat(np.cumsum(sizes) - sizes, lanes) + place * stretch
    length = np.minimum(stretch, sizes[lane_text] - place * stretch)
    order = np.argsort(-length, kind="stable")
    start, length, lane_text = start[order], length[order], lane_text[order]
    state = np.repeat(model.roots[:, None], len(start), axis=1)
    phrases = np.zeros(state.shape, np.int32)
    active = np.searchsorted(-length, -np.arange(stretch), side="left")
    for step in range(int(length[0]) if len(length) else 0):
        n = active[step]
        cell = model.table[state[:, :n] + codes[start[:n] + step]]
        phrases[:, :n] += cell & 1
        state[:, :n] = cell >> 1
    total = np.array([np.bincount(lane_text, weights=p, minlength=len(texts)) for p in phrases]).reshape(len(model.languages), len(texts))
    return total, letters, known


def in_parts(texts: list[str], characters: int) -> Iterator[list[str]]:
    """Split a batch so that the parts hold about ``characters`` characters, and one text at least."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= characters:
            yield part
            part, size = [], 0
    if part:
        yield part


def predictions(texts: list[str], model: LanguageModel) -> pd.DataFrame:
    """Language, score, share of known letters and cost of each text."""
    phrases, letters, known = parse(texts, model)
    cost = phrases * model.phrase_bits[:, None]
    names = np.array([*model.languages, UNDETERMINED], dtype=object)
    if not len(model.languages):
        return pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0, "known": 0.0, "cost": 0.0})
    best, ordered = cost.argmin(axis=0), np.sort(cost, axis=0)
    score = 1 - ordered[0] / np.maximum(ordered[1], 1e-9) if len(cost) > 1 else np.ones(len(texts))
    return pd.DataFrame(
        {
            "lang_pred": names[np.where(letters > 0, best, len(model.languages))],
            "score": np.where(letters > 0, score, 0.0).clip(0, 1),
            "known": known / np.maximum(letters, 1),
            "cost": (ordered[0] - SPARE_BITS).clip(0) / np.maximum(letters, 1),
        }
    )


def language_of(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """Struct of ``lang_pred``, ``score``, ``known`` and ``cost`` for each text.

    ``lang_pred`` is the likeliest learned language, ties going to the first
    by name, or ``und`` for texts that are null or have no letter. ``score``
    is how much cheaper it is than the next, from 0 to 1. ``known`` is the
    share of letters that occur in any sample. ``cost`` is how many bits a
    letter the phrases of the likeliest language take, beyond ``SPARE_BITS``.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, known double, cost double")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.fillna("").tolist()
            yield pd.concat([predictions(part, shared.value) for part in in_parts(texts, 500_000)] or [predictions([], shared.value)], ignore_index=True)

    return language(text.cast("string"))


def cost_limits(labelled: DataFrame, model: LanguageModel, *, characters: int = 150, least: int = 20) -> dict[str, float]:
    """The cost by language beyond which a text is in none of the learned ones.

    It is a quarter above what 99 of 100 labelled texts cost at most, among all
    there are. They are read up to the ``characters`` in their middle, which
    the model's sample may hold. Costs count in thousandths of a bit.
    Languages with under ``least`` texts long enough for that have no limit.
    """
    before = F.substring(F.col("text"), F.lit(1), middle_of("text", characters) - 1)
    cost = language_of(before, model, labelled.sparkSession)["cost"]
    long = labelled.where("lang is not null").where(F.length("text") >= 4 * characters)
    costs = long.select("lang", F.round(cost, 3).alias("cost")).groupBy("lang", "cost").agg(F.count("*").alias("n"))
    found = costs.groupBy("lang").agg(F.percentile("cost", 0.99, F.col("n")).alias("most"), F.sum("n").alias("texts"))
    return {r.lang: 1.25 * r.most for r in found.where(F.col("texts") >= least).collect()}


def in_a_known_language(documents: DataFrame, least_known: float = 0.5) -> DataFrame:
    """The documents whose text is in one of the languages that their ``lang`` column teaches.

    Rejected are texts without a letter, those of which under ``least_known``
    of the letters occur in any language's sample, and those that cost clearly
    more than labelled texts of the likeliest language. If no row has a
    language, nothing can be told and every text with a letter stays.
    """
    model = fit(documents, "doc_id")
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    limits = cost_limits(documents, model)
    language = language_of(F.col("text"), model, documents.sparkSession)
    rows = documents.select(F.struct("*").alias("row"), language.alias("language"))
    limit = F.create_map(*[F.lit(x) for name in model.languages for x in (name, limits.get(name, float("inf")))])[F.col("language.lang_pred")]
    known = (F.col("language.lang_pred") != UNDETERMINED) & (F.col("language.known") >= least_known)
    return rows.where(known & (F.col("language.cost") <= limit)).select("row.*")
