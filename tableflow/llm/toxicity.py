"""Toxicity by class-conditional language models.

One Kneser-Ney model of the letters in words is learned from toxic texts and
one from ordinary texts. Both back off to continuation counts of the whole
corpus, so what is rare in either class says little about the class. A text's
score compares the two likelihoods, normalised by its number of words.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from math import exp, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableflow.llm.storage import stored

ORDER = 5
DISCOUNT = 0.75
# A toxic text is ordinary but for some expressions; this share of its words follows the toxic model.
TOXIC_SHARE = 0.003
# Scripts without spaces have long runs of letters; they are read in pieces.
WORD = re.compile(r"[^\W\d_]{1,24}")
MOST_WORDS = 200_000


def runs(word: str) -> list[str]:
    """Each letter of a word, and its end, after up to ``ORDER - 1`` characters; a space marks both ends."""
    padded = f" {word} "
    return [padded[max(0, end - ORDER) : end] for end in range(2, len(padded) + 1)]


@dataclass
class ToxicityModel:
    """Log-ratios of runs of letters and of contexts, and the normalised ratio at which either label is as likely."""

    seen: dict[str, float]
    unseen: dict[str, float]
    middle: float = 0.0
    width: float = 0.001
    words: dict[str, float] = field(default_factory=dict)

    def word_ratio(self, word: str) -> float:
        """How much likelier a word makes a toxic text, as a logarithm."""
        ratio = sum(self.seen[run] if run in self.seen else self.unseen.get(run[:-1], 0.0) for run in runs(word))
        return log(1 - TOXIC_SHARE + TOXIC_SHARE * exp(min(ratio, 50.0)))

    def normalised(self, text: str | None) -> float:
        """The mean over all words; 0 without any."""
        total = size = 0
        for word in WORD.findall((text or "").lower()):
            ratio = self.words.get(word)
            if ratio is None:
                if len(self.words) >= MOST_WORDS:
                    self.words.clear()
                ratio = self.words[word] = self.word_ratio(word)
            total, size = total + ratio, size + 1
        return total / size if size else 0.0


def count_runs(texts: DataFrame) -> DataFrame:
    """Every run of the corpus ``(text, label, held)``, with the number of ordinary and toxic texts that have its words.

    ``held_ordinary`` and ``held_toxic`` are those numbers in texts held back;
    texts without a label count for neither. A word counts once for each text,
    so that one text which repeats itself doesn't make its words typical.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = defaultdict(Counter)
        for batch in batches:
            for text, kind in zip(batch.column(0), batch.column(1).to_pylist()):
                words[kind].update(set(WORD.findall(text.as_py().lower())))
                if len(words[kind]) > MOST_WORDS:
                    yield counted(kind, words.pop(kind))
        for kind, found in words.items():
            yield counted(kind, found)

    def counted(kind: str, words: Counter) -> pa.RecordBatch:
        total = Counter()
        for word, n in words.items():
            for run in runs(word):
                total[run] += n
        columns = {"run": pa.array(total, pa.string()), "kind": pa.array([kind] * len(total), pa.string()), "n": pa.array(total.values(), pa.int64())}
        return pa.RecordBatch.from_pydict(columns)

    name = F.when(F.col("label") == 1, "toxic").when(F.col("label") == 0, "ordinary")
    kind = F.when(name.isNull(), "none").otherwise(F.concat(F.when(F.col("held"), "held_").otherwise(""), name))
    found = texts.select("text", kind.alias("kind")).mapInArrow(count, "run string, kind string, n long")
    return found.groupBy("run").agg(*[F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(k) for k in ("ordinary", "toxic", "held_ordinary", "held_toxic")])


def shared_backoff(corpus: DataFrame) -> DataFrame:
    """``(run, p)``: the Kneser-Ney probability of a run's last letter after the others.

    Runs count by how many different characters precede them in ``corpus``. There is
    one row for each run that something precedes, up to ``ORDER - 1`` letters long.
    """
    tail, context = F.expr("substring(run, 2)"), F.expr("left(run, length(run) - 1)")
    longest, levels = corpus.select("run"), []
    for length in range(ORDER, 1, -1):
        known = longest.where(F.length("run") == length)
        if levels:
            known = known.unionByName(levels[-1].select("run")).distinct()
        levels.append(known.groupBy(tail.alias("run")).agg(F.count("*").alias("n")))
    own = Window.partitionBy("context")
    probable = None
    for level in reversed(levels):
        sums = level.withColumn("context", context).select(
            "run", "n", F.sum("n").over(own).alias("total"), F.count("*").over(own).alias("kinds")
        )
        if probable is None:
            lower = sums.withColumn("lower", 1 / F.col("kinds"))
        else:
            lower = sums.withColumn("tail", tail).join(probable.select(F.col("run").alias("tail"), F.col("p").alias("lower")), "tail")
        level_p = lower.select("run", smoothed("n", "total", "kinds", F.col("lower")).alias("p"))
        probable = stored(level_p, "toxicity-backoff")
        found = probable if level is levels[-1] else found.unionByName(probable)
    return found


def smoothed(n: str, total: str, kinds: str, lower: Column) -> Column:
    """Discounted counts after a context; what is taken off follows the lower order, and so does all after an unseen context."""
    return F.when(F.col(total) > 0, (F.greatest(F.col(n) - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col(kinds) * lower) / F.col(total)).otherwise(lower)


def log_ratios(counts: DataFrame, backoff: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(run, ratio)`` for runs with ``ordinary`` or ``toxic`` texts, and ``(context, ratio)`` for all others after their contexts.

    The shared backoff cancels out in runs that neither class has. So what is
    needed to score grows with the labelled texts only, while the backoff is
    counted over all.
    """
    own = Window.partitionBy("context")
    labelled = counts.where("ordinary + toxic > 0").withColumn("context", F.expr("left(run, length(run) - 1)"))
    for kind in ("ordinary", "toxic"):
        labelled = labelled.withColumns({f"{kind}_total": F.sum(kind).over(own), f"{kind}_kinds": F.count(F.when(F.col(kind) > 0, 1)).over(own)})
    both = labelled.withColumn("tail", F.expr("substring(run, 2)")).join(backoff.select(F.col("run").alias("tail"), "p"), "tail")
    toxic, ordinary = (smoothed(kind, f"{kind}_total", f"{kind}_kinds", F.col("p")) for kind in ("toxic", "ordinary"))
    rest = lambda kind: F.when(F.col(f"{kind}_total") > 0, DISCOUNT * F.col(f"{kind}_kinds") / F.col(f"{kind}_total")).otherwise(1.0)
    contexts = labelled.groupBy("context").agg(*[F.first(f"{kind}_{part}").alias(f"{kind}_{part}") for kind in ("toxic", "ordinary") for part in ("total", "kinds")])
    return both.select("run", F.log(toxic / ordinary).alias("ratio")), contexts.select("context", F.log(rest("toxic") / rest("ordinary")).alias("ratio"))


def calibrated(model: ToxicityModel, held: DataFrame) -> ToxicityModel:
    """Put the middle of the score where the labels of ``held`` are told apart best, by F1.

    The driver gets one row for each label and ratio, rounded, of the held labels.
    """
    ratio = normalised_ratio(F.col("text"), model, held.sparkSession)
    counts = held.select("label", F.round(ratio, 5).alias("ratio")).groupBy("label", "ratio").count().toPandas()
    table = counts.pivot_table(index="ratio", columns="label", values="count", aggfunc="sum", fill_value=0).sort_index(ascending=False)
    if table.shape[1] < 2:
        return replace(model, middle=0.005, words={})
    hits, false = table[1].cumsum().to_numpy(), table[0].cumsum().to_numpy()
    best = int(np.argmax(2 * hits / (hits + false + hits[-1])))
    values = table.index.to_numpy()
    return replace(model, middle=float(values[best] + values[min(best + 1, len(values) - 1)]) / 2, words={})


def normalised_ratio(text: Column, model: ToxicityModel, spark: SparkSession) -> Column:
    """The mean log-ratio of each text."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def ratio(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.normalised(t) for t in texts], dtype="float64")

    return ratio(text.cast("string"))


def fit(documents: DataFrame, labels: DataFrame, *, rows: int = 40_000) -> ToxicityModel:
    """Learn from all texts of ``(doc_id, text)`` and from ``(doc_id, label)``, where 1 is toxic and 0 is not.

    About ``rows`` labels at most are used, drawn by a hash of ``doc_id``, so
    that they fit in a broadcast and no text moves. A quarter of them sets the
    middle of the score for models of the others; then both models learn from
    all of them. All texts count for what the classes share. Other labels and null texts teach
    nothing. Without both labels the score stays near 0.
    """
    labels = labels.where("doc_id is not null and label in (0, 1)")
    share = min(1.0, rows / max(1, labels.count()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    drawn = F.broadcast(
        labels.where(place < share * 1_000_000).select("doc_id", F.col("label").cast("int").alias("label"), (F.xxhash64(F.lit(1), "doc_id") % 4 == 0).alias("held"))
    )
    texts = documents.where("text is not null").select("doc_id", "text")
    counts = stored(count_runs(texts.join(drawn, "doc_id", "left").select("text", "label", "held")), "toxicity-runs")
    backoff = stored(shared_backoff(counts), "toxicity-backoff")
    model = calibrated(ToxicityModel(*_tables(counts, backoff)), texts.join(drawn.where("held"), "doc_id"))
    every = counts.select("run", *[(F.col(kind) + F.col(f"held_{kind}")).alias(kind) for kind in ("ordinary", "toxic")])
    seen, unseen = _tables(every, backoff)
    return replace(model, seen=seen, unseen=unseen)


def _tables(counts: DataFrame, backoff: DataFrame) -> list[dict[str, float]]:
    """The log-ratios on the driver: one number for each run and context of the drawn labels' texts."""
    return [dict(zip(*[found[c] for c in found])) for found in (df.toPandas() for df in log_ratios(counts, backoff))]


def toxicity_of(text: Column, model: ToxicityModel, spark: SparkSession) -> Column:
    """Score from 0 to 1, higher for toxic texts; null and empty texts have the ratio 0."""
    ratio = (normalised_ratio(text, model, spark) - model.middle) / model.width
    return 1 / (1 + F.exp(-F.greatest(F.lit(-50.0), F.least(F.lit(50.0), ratio))))
