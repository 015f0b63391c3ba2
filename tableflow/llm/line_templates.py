"""Dropping lines that recur across documents, by a log-template tree.

Lines go down a tree of fixed depth: by their number of words, then by their
leading words. Words with digits are variable fields from the start. In a
leaf, each line also gives up its words that the fewest other lines have in
the same place, up to a fifth of them: those are the fields that vary. What
remains is the line's template. Lines with the same template thus agree in
all other words, whatever else the leaf holds and in whatever order it came.
A template found in several documents is boilerplate. Lines of few words say
too little for a template and recur only as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableflow.llm.storage import stored

FIELD = b"\0"  # a variable field; no word of a line can be this
DIGIT = re.compile(rb"(?<!\S)[^\s\d]*\d\S*")
# Letters of scripts without spaces between words, in UTF-8: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
LETTER = re.compile(rb"(?s)\xe0[\xb8-\xbb].|\xe1[\x80-\x82\x9e\x9f].|\xe3[\x80-\xbf].|[\xe4-\xe9]..|\xf0[\xa0-\xb3]..")
EXACT = (1 << 64) - 1  # seed for lines that are compared as they are; others have their number of words


def digest(text: bytes, seed: int = 0) -> int:
    """XXH64 as a signed long."""
    value = xxhash.xxh64_intdigest(text, seed)
    return value - (1 << 64) if value >> 63 else value


def words_of(line: bytes) -> list[bytes]:
    """The words of a line, fields for those with digits; a letter of a script without spaces is a word."""
    return DIGIT.sub(FIELD, line if line.isascii() else LETTER.sub(rb" \g<0> ", line)).split()


def place_line(line: bytes, words: list[bytes], leading: int, least_words: int) -> tuple[int, int]:
    """The leaf of a line and its hash there.

    A line with under ``least_words`` words besides its fields has a leaf of
    its own, by its exact words.
    """
    if len(words) - words.count(FIELD) < least_words:
        exact = digest(b" ".join(line.split()), EXACT)
        return exact, exact
    return digest(b" ".join(words[:leading]), len(words)), digest(b" ".join(words))


def parse_lines(texts: DataFrame, leading: int, least_words: int) -> DataFrame:
    """``(doc_id, line_no, leaf, line)`` for every line of ``(doc_id, text)`` that isn't blank."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc_id, number, *place_line(line, words_of(line), leading, least_words))
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                for number, line in enumerate((text.as_py() or b"").split(b"\n"))
                if line.strip()
            ]
            columns = zip(*rows) if rows else [()] * 4
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "line_no", "leaf", "line"])

    return texts.mapInArrow(parse, "doc_id long, line_no int, leaf long, line long")


def parse_words(texts: DataFrame, leading: int, least_words: int) -> DataFrame:
    """``(leaf, line, words)`` for the lines of ``(text, numbers)`` with these numbers: a 64-bit hash for each word, 0 for fields."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, numbers in zip(batch.column(0), batch.column(1).to_pylist()):
                lines = (text.as_py() or b"").split(b"\n")
                for line in (lines[n] for n in numbers if n < len(lines)):
                    words = words_of(line)
                    rows.append((*place_line(line, words, leading, least_words), [0 if w == FIELD else digest(w) or 1 for w in words]))
            columns = zip(*rows) if rows else [()] * 3
            types = [pa.int64(), pa.int64(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["leaf", "line", "words"])

    return texts.mapInArrow(parse, "leaf long, line long, words array<long>")


def templates(lines: DataFrame, agreement: float) -> DataFrame:
    """``(leaf, line, template)`` for distinct lines ``(leaf, line, words)``.

    A line's words are ranked by how many lines of its leaf have them in the
    same place. The rarest, at most the share that ``agreement`` leaves, are
    fields; the template is made of the others and their places. Counts are
    added up before they move, so a leaf of any size is spread over tasks.
    """
    places = lines.select("leaf", "line", F.posexplode("words").alias("place", "word")).where("word <> 0")
    common = places.groupBy("leaf", "place", "word").agg(F.count("*").alias("n"))
    ranked = places.join(common, ["leaf", "place", "word"]).groupBy("leaf", "line").agg(F.array_sort(F.collect_list(F.struct("n", "place", "word"))).alias("words"))
    fields = F.floor(F.size("words") * F.lit(1 - agreement) + 1e-9).cast("int")
    constant = F.array_sort(F.transform(F.slice("words", fields + 1, F.size("words")), lambda w: F.struct(w["place"], w["word"])))
    return ranked.select("leaf", "line", F.xxhash64(constant).alias("template"))


def recurring_lines(documents: DataFrame, *, leading: int = 3, agreement: float = 0.8, least_words: int = 3) -> DataFrame:
    """``(doc_id, line_no, first_id)``: lines whose template an earlier document has.

    ``line_no`` counts from 0, and ``first_id`` is the smallest ``doc_id``
    with the template, which keeps its lines. A line goes only if at least
    the share ``agreement`` of its words, fields with digits aside, are in the
    same places of a line that stays. Lines with under ``least_words`` words
    besides such fields recur only if they are equal.
    """
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    lines = stored(parse_lines(texts, leading, least_words), "lines")
    spread = [F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")]
    distinct = stored(lines.groupBy("leaf", "line").agg(*spread, F.min(F.struct("doc_id", "line_no")).alias("at")), "distinct-lines")
    # Only leaves with several lines, from several documents, need their words.
    varied = distinct.groupBy("leaf").agg(F.min("first_id").alias("a"), F.max("last_id").alias("b"), F.count("*").alias("n")).where("a < b and n > 1")
    compared = stored(distinct.join(varied.select("leaf"), "leaf", "left_semi"), "compared-lines")
    wanted = compared.groupBy(F.col("at.doc_id").alias("doc_id")).agg(F.collect_list("at.line_no").alias("numbers"))
    # They lie in a steady share of all documents, so both sides of this join grow alike.
    words = parse_words(texts.join(wanted.hint("merge"), "doc_id").select("text", "numbers"), leading, least_words)
    known = compared.join(templates(stored(words.dropDuplicates(["leaf", "line"]), "line-words"), agreement), ["leaf", "line"])
    known = stored(known.select("leaf", "line", "template", "first_id", "last_id"), "line-templates")
    first = known.groupBy("leaf", "template").agg(F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id")).where("first_id < last_id")
    alike = known.select("leaf", "line", "template").join(first, ["leaf", "template"]).select("leaf", "line", "first_id")
    equal = distinct.where("first_id < last_id").select("leaf", "line", "first_id")
    recurring = alike.unionAll(equal).groupBy("leaf", "line").agg(F.min("first_id").alias("first_id"))
    return lines.join(recurring, ["leaf", "line"]).where("doc_id <> first_id").select("doc_id", "line_no", "first_id")


def without_recurring_lines(documents: DataFrame, **options) -> DataFrame:
    """``(row, text, dropped)``: each document as it was, its text without recurring lines, and their number.

    The document with the smallest id keeps a recurring line, so no content
    is lost; a copy of a whole document becomes an empty text. Null texts and
    documents without an id stay as they are, and rows that repeat an id
    count as one document.
    """
    lines = recurring_lines(documents, **options).groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("line_no").alias("lines"))
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("at"), "text")
    rest = F.filter(F.split("text", "\n", -1), lambda line, number: ~F.array_contains("lines", number))
    return rows.join(lines, F.col("at") == F.col("id"), "left").select(
        "row",
        F.when(F.col("lines").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")).alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).alias("dropped"),
    )


def drop_recurring_lines(documents: DataFrame, **options) -> DataFrame:
    """The documents without recurring lines; those of which nothing else is left go.

    Columns stay as they are but for ``text`` and, if present, ``n_chars``.
    """
    cleaned = without_recurring_lines(documents, **options).where("dropped = 0 or text <> ''")
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in documents.columns])
