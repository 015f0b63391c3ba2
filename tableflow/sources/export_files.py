"""Parse landed CSV export files, held as one row per line, into records.

Input is a DataFrame of ``(file_name, landed_at, line_no, text)`` lines.
Parsing is distributed: no step needs a file's lines in one task.

* Record boundaries. A quoted field may contain line breaks, so a record can
  span lines. Only lines with an odd number of double quotes open or close
  such a field; those lines are rare, and pairing them per file (1st opens,
  2nd closes, ...) gives the multi-line spans. Their ranks come from a
  chunked prefix count, so even a file holding a large share of the data is
  ranked by many tasks. Every other line is a record of its own, so the
  bulk of the data never moves to find its record.
* Headers. Line 1 of a file is its header when it names the catalog columns;
  headers are one row per file and are joined to the records behind a size
  check.
* Scans. One pass over the lines stores those two kinds of line; everything
  about headers and record boundaries is worked out from that small table.
* Fields. Fields are matched left to right by a linear regular expression
  (a quoted field, or text up to the next comma), then unquoted. Values are
  converted to the catalog types with explicit patterns, so a malformed value
  is detected rather than silently cast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import lookup_join
from ..session import cut_lineage, spread
from ..schema import SONG_COLUMNS, SONG_FIELDS

# A field: text and quoted runs up to the next comma outside quotes. Runs are
# matched possessively, so long fields take no stack; a lone quote is text.
# The text is prefixed with a comma so that every field follows one.
_FIELD = r',((?:[^,"]++|"[^"]*+"|")*+)'

# Tokens that stand for a missing value.
NULL_TOKENS = ["", "NA", "null"]

_INT = r"^[+-]?[0-9]+$"
_DOUBLE = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[Nn][Aa][Nn])$"
_BOOL_TOKENS = ["true", "false", "1", "0"]


def clean_lines(lines: DataFrame) -> DataFrame:
    """Drop a leading byte-order mark from line 1 and a final carriage return."""
    raw = F.col("text")
    text = F.when(raw.contains("\r"), F.regexp_replace(raw, "\r$", "")).otherwise(raw)  # few lines need the slow search
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)
    return lines.withColumn("text", text)


def _quote_count(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"'), F.lit("")))


def _is_skippable(text: Column) -> Column:
    return (F.trim(text) == F.lit("")) | text.startswith("#")


def marked_lines(lines: DataFrame) -> DataFrame:
    """The cleaned lines that shape how others are read, found in one pass and stored.

    Kept are line 1 of each file, with its text in ``first_line``, and the
    lines with an odd number of quotes (``odd``).
    """
    odd = _quote_count(F.col("text")) % 2 == 1
    return cut_lineage(
        lines.where((F.col("line_no") == 1) | odd).select(
            "file_name",
            "line_no",
            F.when(F.col("line_no") == 1, F.col("text")).alias("first_line"),
            odd.alias("odd"),
            F.col("text").startswith("#").alias("comment"),
        )
    )


# Lines per chunk when ranking quote-opening lines within a file: bounds the
# rows one window task sorts, however large a single file is.
RANK_CHUNK_LINES = 1 << 20


def odd_line_pairs(marked: DataFrame, chunk_lines: int = RANK_CHUNK_LINES) -> DataFrame:
    """``(file_name, line_no, k, next_line)`` for the lines with an odd quote
    count: ``k`` numbers them 1, 2, ... in line order within each file and
    ``next_line`` is the following such line of the file (null for the last).

    The numbering is a distributed prefix count: lines are ranked inside
    fixed-size chunks of the file, and each chunk adds the counts of the
    file's earlier chunks, taken from a small per-chunk table that also
    gives the first odd line of the next chunk. No task holds more than one
    chunk, even for a file with a large share of all lines. Only the few odd
    lines take part, so the join here is cheap.
    """
    odd = marked.where("odd").select(
        "file_name", "line_no", F.floor((F.col("line_no") - 1) / F.lit(chunk_lines)).alias("chunk"), "comment"
    )
    per_chunk = odd.groupBy("file_name", "chunk").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_line")
    )
    chunks = Window.partitionBy("file_name").orderBy("chunk")
    offsets = per_chunk.select(
        "file_name",
        "chunk",
        F.coalesce(F.sum("n").over(chunks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
        F.lead("first_line").over(chunks).alias("next_chunk_line"),
    )
    in_chunk = Window.partitionBy("file_name", "chunk").orderBy("line_no")
    return odd.join(offsets, ["file_name", "chunk"]).select(
        "file_name",
        "line_no",
        (F.col("offset") + F.row_number().over(in_chunk)).alias("k"),
        F.coalesce(F.lead("line_no").over(in_chunk), F.col("next_chunk_line")).alias("next_line"),
        "chunk",
        "comment",
    )


def _after_comments(pairs: DataFrame) -> DataFrame:
    """Add ``since``: the ``k`` of the last comment line before each odd line, or 0.

    A ``#`` line with an odd quote count leaves the file outside quotes: it
    either closes a field or is a comment. Pairing starts again after it.
    """
    comment_k = F.max(F.when(F.col("comment"), F.col("k")))
    chunks = Window.partitionBy("file_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = pairs.groupBy("file_name", "chunk").agg(comment_k.alias("last")).select(
        "file_name", "chunk", F.max("last").over(chunks).alias("earlier")
    )
    in_chunk = Window.partitionBy("file_name", "chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    return pairs.join(earlier, ["file_name", "chunk"]).withColumn(
        "since", F.coalesce(comment_k.over(in_chunk), F.col("earlier"), F.lit(0))
    )


def multiline_spans(marked: DataFrame) -> DataFrame:
    """``(file_name, line_no, record_line)`` for lines inside multi-line records.

    Lines with an odd quote count are paired in order within each file (the
    1st opens and the 2nd closes a quoted field, and so on); a pair makes
    lines open..close one record starting at open. An opening line without
    a closing partner keeps its own line only. A comment line opens nothing,
    and pairing starts again after it.
    """
    opens = _after_comments(odd_line_pairs(marked)).where(
        ((F.col("k") - F.col("since")) % 2 == 1) & ~F.col("comment") & F.col("next_line").isNotNull()
    )
    return opens.select(
        "file_name",
        F.explode(F.sequence("line_no", "next_line")).alias("line_no"),
        F.col("line_no").alias("record_line"),
    )


def split_records(lines: DataFrame, marked: DataFrame) -> DataFrame:
    """Group cleaned lines into records, given their ``marked_lines``.

    Returns ``(file_name, landed_at, record_line, text)`` where ``record_line``
    is the line number of the record's first line and ``text`` joins its
    lines with line breaks. Blank lines and ``#`` comment lines outside a
    quoted field are dropped. Records are spread over all cores, as taking
    them apart is much work.
    """
    spans = multiline_spans(marked)
    located = lookup_join(lines, spans, ["file_name", "line_no"], "left")
    single = located.where(F.col("record_line").isNull() & ~_is_skippable(F.col("text"))).select(
        "file_name", "landed_at", F.col("line_no").alias("record_line"), "text"
    )
    multi = (
        located.where(F.col("record_line").isNotNull())
        .groupBy("file_name", "record_line")
        .agg(
            F.first("landed_at").alias("landed_at"),
            F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("parts"),
        )
        .select(
            "file_name",
            "landed_at",
            "record_line",
            F.array_join(F.transform("parts", lambda p: p["text"]), "\n").alias("text"),
        )
    )
    return spread(single, lines, "file_name", "record_line").unionByName(multi)


def split_fields(text: Column) -> Column:
    """The unquoted fields of one CSV record, as an array of strings."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(1))
    return F.when(text.contains('"'), F.transform(raw, _unquote)).otherwise(F.split(text, ",", -1))


def _unquote(f: Column) -> Column:
    """The text of a field that is one quoted run; any other field stays as it is."""
    inner = F.substr(f, F.lit(2), F.length(f) - 2)
    one_run = ~F.contains(F.replace(inner, F.lit('""'), F.lit("")), F.lit('"'))
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2) & one_run
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)


def header_names(text: Column) -> Column:
    """Column names of a header line, with surrounding blanks removed."""
    return F.transform(split_fields(text), lambda n: F.trim(n))


def is_null_token(v: Column) -> Column:
    return v.isNull() | v.isin(*NULL_TOKENS)


def convert(v: Column, kind: str) -> tuple[Column, Column]:
    """Typed value of text ``v`` and whether the text is acceptable for ``kind``.

    Missing tokens give null and are acceptable. Integers may carry a sign
    and leading zeros; booleans are true, false, 1 or 0 in any case; doubles
    are decimal or exponent numbers or NaN.
    """
    missing = is_null_token(v)
    if kind == "string":
        return F.when(~missing, v), F.lit(True)
    if kind == "int":
        ok = v.rlike(_INT)
        value = F.when(ok, v.try_cast("int"))
    elif kind == "double":
        ok = v.rlike(_DOUBLE)
        value = F.when(ok, v.try_cast("double"))
    elif kind == "boolean":
        low = F.lower(v)
        ok = low.isin(*_BOOL_TOKENS)
        value = F.when(ok, low.isin("true", "1"))
    else:
        raise ValueError(kind)
    value = F.when(~missing, value)
    acceptable = missing | value.isNotNull()
    return value, acceptable


def with_headers(records: DataFrame, marked: DataFrame, derived: dict[str, Column]) -> DataFrame:
    """Attach each file's header names (from its line 1) to its records, and what is ``derived`` from ``header``.

    That is worked out once for each file, and for a record only if its file has no line 1.
    """
    headers = marked.where("line_no = 1").select("file_name", header_names(F.col("first_line")).alias("header")).withColumns(derived)
    joined = lookup_join(records, headers, "file_name", "left")
    return joined.withColumns({name: F.coalesce(F.col(name), value) for name, value in derived.items()})


def has_all(header: Column, names: Sequence[str]) -> Column:
    return F.forall(F.array(*[F.lit(n) for n in names]), lambda n: F.array_contains(header, n))


def raw_values(records: DataFrame, marked: DataFrame, headed: Column, by_position: Column) -> DataFrame:
    """Records with their fields and the raw text of every catalog column.

    ``headed`` says whether the file's line 1 is a header (that line is then
    not a record); ``by_position`` says whether fields follow the catalog
    column order instead of the header names. Each step is its own
    projection, so the field split runs once per row.
    """
    places = F.array(
        *[
            F.when(by_position, F.lit(i)).otherwise(F.array_position("header", F.lit(name)) - 1).cast("int")
            for i, name in enumerate(SONG_COLUMNS)
        ]
    )
    joined = with_headers(records, marked, {"headed": headed, "places": places})
    split = joined.select(
        "file_name",
        "landed_at",
        "record_line",
        "text",
        "header",
        split_fields(F.col("text")).alias("fields"),
        "headed",
        "places",
    ).where(~(F.col("headed") & (F.col("record_line") == 1)))
    return split.select(
        "file_name",
        "landed_at",
        "record_line",
        "text",
        "header",
        "fields",
        "headed",
        *[
            F.when(F.col("places")[i] >= 0, F.get("fields", F.col("places")[i])).alias(f"_raw_{i}")
            for i in range(len(SONG_COLUMNS))
        ],
    )


def typed_values(raw: DataFrame) -> DataFrame:
    """Add each catalog column, typed, and ``_ok_<i>`` saying whether its text converted."""
    converted = [convert(F.col(f"_raw_{i}"), kind) for i, (_, kind) in enumerate(SONG_FIELDS)]
    return raw.select(
        "*",
        *[value.alias(name) for (name, _), (value, _) in zip(SONG_FIELDS, converted)],
        *[ok.alias(f"_ok_{i}") for i, (_, ok) in enumerate(converted)],
    )


def computed_once(rows: DataFrame) -> DataFrame:
    """The same rows, such that filters on them are applied to computed columns.

    A filter on a column is otherwise moved to below the projections that make
    it, with their expressions written out wherever they are used: a filter on
    the rejection reason would split each record about a hundred times. Filters
    are not moved past a generator, here one of a single row.
    """
    return rows.select(F.inline_outer(F.array(F.struct(*rows.columns))))


def parse_lenient(records: DataFrame, marked: DataFrame) -> DataFrame:
    """Typed catalog rows from every record, best effort.

    A file's line 1 is its header when it names ``artist``; otherwise the
    file has no header and fields follow the catalog column order. Missing
    fields are null, surplus fields are dropped and values that do not
    convert are null.
    """
    headed = F.coalesce(F.array_contains("header", "artist"), F.lit(False))
    raw = raw_values(records, marked, headed, ~headed)
    return typed_values(raw).select("file_name", "record_line", *SONG_COLUMNS)


def parse_validated(records: DataFrame, marked: DataFrame) -> DataFrame:
    """Every record with its typed values and a rejection reason.

    A file is headed when line 1 names all catalog columns (in any order,
    extra names allowed). Returns ``(file_name, landed_at, line_no, text,
    reason, <catalog columns>)`` where ``reason`` is null for a valid record,
    ``no_header`` for any record of an unheaded file, ``field_count`` when
    the field count differs from the header's, and ``bad_value`` when a
    field does not convert to its column's type.
    """
    headed = F.coalesce(has_all(F.col("header"), SONG_COLUMNS), F.lit(False))
    typed = typed_values(raw_values(records, marked, headed, F.lit(False)))
    all_ok = F.lit(True)
    for i in range(len(SONG_COLUMNS)):
        all_ok = all_ok & F.col(f"_ok_{i}")
    reason = (
        F.when(~F.col("headed"), F.lit("no_header"))
        .when(F.size("fields") != F.size("header"), F.lit("field_count"))
        .when(~all_ok, F.lit("bad_value"))
    )
    checked = typed.select(
        "file_name",
        "landed_at",
        F.col("record_line").cast("int").alias("line_no"),
        "text",
        reason.alias("reason"),
        *SONG_COLUMNS,
    )
    return computed_once(checked)
