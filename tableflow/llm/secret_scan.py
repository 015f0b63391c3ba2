"""Secrets in texts: assigned values, access keys, long hex runs and random strings.

The first three kinds are patterns. Random strings are told from ordinary
identifiers by two character Markov models, one of each, compared by their
log-likelihood ratio. Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["assign", "access", "hex", "random"]
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": r"[A-Za-z0-9+/_=-]{20,}",
}
IDENTIFIER = r"[A-Za-z0-9+/_=-]{4,}"
LEAST_ASSIGNED = 6
# Identifier characters lie between "+" and "z"; a pair of them is one cell of the model.
FIRST, SPAN = ord("+"), ord("z") - ord("+") + 1
SYMBOLS = 66

CHUNK = 100
NO_CHUNKS = "cast(array() as array<struct<at:int,parts:array<struct<gap:string,match:string,value:string>>>>)"
NO_SPANS = "cast(array() as array<struct<start:int,place:int,kind:string,end:int,value:string>>)"


def found(text: Column, kind: str) -> Column:
    """The leftmost non-overlapping matches of a kind, with positions in code points.

    Splitting by the pattern gives the stretches between the matches; adding
    up both lengths gives each match's start and end. Sums are made for chunks
    of matches first, since an array that grows by one is copied each time.
    """
    pattern = F.lit(PATTERNS[kind])
    value = F.regexp_extract_all(text, pattern, F.lit(2 if kind == "assign" else 0))
    parts = F.arrays_zip(
        F.split(text, PATTERNS[kind], -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        value.alias("value"),
    )
    size = lambda part: F.length(part["gap"]) + F.coalesce(F.length(part["match"]), F.lit(0))

    def place_chunk(state: Column, chunk: Column) -> Column:
        length = F.aggregate(chunk, F.lit(0), lambda total, part: total + size(part))
        placed = F.array(F.struct(state["at"].alias("at"), chunk.alias("parts")))
        return F.struct((state["at"] + length).alias("at"), F.concat(state["chunks"], placed).alias("chunks"))

    def place_match(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = state["at"] + size(part)
        span = F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("place"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value")
        )
        kept = F.length(part["value"]) >= (LEAST_ASSIGNED if kind == "assign" else 1)
        return F.struct(end.alias("at"), F.when(kept, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    def spans(parts: Column) -> Column:
        chunks = F.transform(F.sequence(F.lit(1), F.size(parts), F.lit(CHUNK)), lambda first: F.slice(parts, first, F.lit(CHUNK)))
        start = F.struct(F.lit(0).alias("at"), F.expr(NO_CHUNKS).alias("chunks"))
        empty = F.expr(NO_SPANS)
        placed = F.aggregate(chunks, start, place_chunk, lambda state: state["chunks"])
        return F.flatten(F.transform(placed, lambda c: F.aggregate(c["parts"], F.struct(c["at"].alias("at"), empty.alias("spans")), place_match, lambda s: s["spans"])))

    # The array of one element names the parts, so that they are found once and not for every chunk.
    return F.when(text.rlike(PATTERNS[kind]), F.flatten(F.transform(F.array(parts), spans))).otherwise(F.expr(NO_SPANS))


def base_spans(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """``(key, base, candidates)``: spans of the three patterns, and strings long enough to be random ones."""
    text = F.coalesce(F.col("text"), F.lit(""))
    assigned = F.when(text.contains(":") | text.contains("="), found(text, "assign")).otherwise(F.expr(NO_SPANS))
    return documents.select(
        key,
        F.array_sort(F.concat(assigned, found(text, "access"), found(text, "hex"))).alias("base"),
        found(text, "random").alias("candidates"),
    )


@dataclass(frozen=True)
class RandomStringModel:
    """Log-likelihood ratio, random against ordinary, of each pair of characters."""

    ratios: list[float]

    def score(self, value: Column) -> Column:
        """Mean log-likelihood ratio for each character of a string; above 0, random is likelier."""
        code = lambda at: F.ascii(F.substring(value, at, F.lit(1))) - FIRST
        table = F.lit(self.ratios)
        total = F.aggregate(
            F.sequence(F.lit(2), F.length(value)),
            F.lit(0.0),
            lambda sum_, at: sum_ + F.element_at(table, (code(at - 1) * SPAN + code(at) + 1).cast("int")),
        )
        return F.when(F.length(value) > 1, total / (F.length(value) - 1)).otherwise(0.0)


def fit_random_strings(samples: DataFrame, smoothing: float = 40.0) -> RandomStringModel:
    """Learn both models from labelled strings ``(value, secret)``.

    Pairs of characters are counted on the cluster; the driver gets at most
    one count for each pair and label. ``smoothing`` counts are spread evenly
    over the characters that may follow, so with few samples both models are
    near uniform. Nulls and strings under two characters teach nothing.
    """
    pair = F.explode(F.transform(F.sequence(F.lit(2), F.length("value")), lambda at: F.substring(F.col("value"), at - 1, F.lit(2))))
    counts = samples.where(F.length("value") > 1).select("secret", pair.alias("pair")).groupBy("secret", "pair").count()
    allowed = {chr(c) for c in range(FIRST, FIRST + SPAN)}
    seen = {(r.secret, r.pair): r["count"] for r in counts.where(r"pair rlike '^[A-Za-z0-9+/_=-]{2}$'").collect() if set(r.pair) <= allowed}
    before, after = Counter(), Counter()
    for (secret, (a, b)), n in seen.items():
        before[secret, a] += n
        after[secret, b] += n
        after[secret] += n

    def likelihood(secret: bool, a: str, b: str) -> float:
        common = (after[secret, b] + 1) / (after[secret] + SYMBOLS)
        return (seen.get((secret, a + b), 0) + smoothing * common) / (before[secret, a] + smoothing)

    characters = [chr(c) for c in range(FIRST, FIRST + SPAN)]
    return RandomStringModel([log(likelihood(True, a, b) / likelihood(False, a, b)) for a in characters for b in characters])


def ordinary_identifiers(documents: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """Identifiers of about ``rows`` documents, drawn by a hash of their key, that hold no pattern match."""
    share = min(1.0, rows / max(1, documents.count()))
    drawn = documents.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(share * 1_000_000))
    clean = drawn.where(~F.col("text").rlike("|".join(["(?i)(password|passwd|secret|token|api_?key)", PATTERNS["access"], PATTERNS["hex"]])))
    return clean.select(F.explode(F.regexp_extract_all("text", F.lit(IDENTIFIER), F.lit(0))).alias("value"))


def labelled_strings(documents: DataFrame, spans: DataFrame, ordinary_rows: int = 2000) -> DataFrame:
    """Samples to fit from: every value that a pattern found, and ordinary identifiers of a bounded sample."""
    secret = spans.select(F.explode("base").alias("span")).select(F.col("span.value").alias("value"), F.lit(True).alias("secret"))
    return secret.unionAll(ordinary_identifiers(documents, ordinary_rows).withColumn("secret", F.lit(False)))


def scan(spans: DataFrame, model: RandomStringModel, threshold: float = 0.5) -> DataFrame:
    """Add ``spans`` to ``base``: the candidates that are random by more than ``threshold`` for each character.

    Candidates that are an access key or a hex run as a whole are in ``base`` already.
    """
    known = f"^({PATTERNS['access']}|{PATTERNS['hex']})$"
    random = F.filter("candidates", lambda c: ~c["value"].rlike(known) & (model.score(c["value"]) > threshold))
    return spans.withColumn("spans", F.array_sort(F.concat("base", random))).drop("candidates")


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(spans: Column, kind: str) -> Column:
    """Number of spans of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
