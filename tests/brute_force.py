"""Plain-Python reading of export lines, used as an independent check of the
Spark loaders. It walks each file line by line, which is fine for test data."""

from __future__ import annotations

import csv
import math
import re

from tableflow.schema import SONG_FIELDS

COLUMNS = [n for n, _ in SONG_FIELDS]
KINDS = dict(SONG_FIELDS)
NULLS = {"", "NA", "null"}


def records_of_file(lines: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """(first line number, record text) of one file's (line_no, text) lines."""
    out, pending, start = [], None, None
    for no, text in sorted(lines):
        if text.endswith("\r"):
            text = text[:-1]
        if no == 1 and text.startswith("﻿"):
            text = text[1:]
        if pending is None:
            if text.strip(" ") == "" or text.startswith("#"):
                continue
            pending, start = text, no
        else:
            pending = pending + "\n" + text
        if pending.count('"') % 2 == 0:
            out.append((start, pending))
            pending = None
    if pending is not None:
        # An unterminated quote: its first line stands alone, later lines are records.
        first, *rest = pending.split("\n")
        out.append((start, first))
        for i, text in enumerate(rest, start=start + 1):
            if text.strip(" ") and not text.startswith("#"):
                out.append((i, text))
    return out


def fields(text: str) -> list[str]:
    return next(csv.reader([text], quotechar='"', doublequote=True, strict=False))


def convert(value: str | None, kind: str):
    """(typed value, acceptable)."""
    if value is None or value in NULLS:
        return None, True
    if kind == "string":
        return value, True
    if kind == "int":
        if re.fullmatch(r"\s*[+-]?[0-9]+\s*", value):
            n = int(value)
            return (n, True) if -(2**31) <= n < 2**31 else (None, False)
        return None, False
    if kind == "double":
        if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", value):
            return float(value), True
        if value.lower() == "nan":
            return math.nan, True
        return None, False
    if kind == "boolean":
        low = value.lower()
        if low in ("true", "1"):
            return True, True
        if low in ("false", "0"):
            return False, True
        return None, False
    raise ValueError(kind)


def validated(lines_by_file: dict[str, list[tuple[int, str]]]):
    """(valid rows, rejected rows) as the validated loader defines them."""
    valid, rejected = [], []
    for name, lines in lines_by_file.items():
        recs = records_of_file(lines)
        first = dict(lines).get(1, "")
        first = first[:-1] if first.endswith("\r") else first
        first = first[1:] if first.startswith("﻿") else first
        header = [h.strip() for h in fields(first)] if first else []
        headed = all(c in header for c in COLUMNS)
        for start, text in recs:
            if headed and start == 1:
                continue
            if not headed:
                rejected.append((name, start, "no_header", text))
                continue
            f = fields(text) if text else [""]
            if len(f) != len(header):
                rejected.append((name, start, "field_count", text))
                continue
            row, ok = [], True
            for c in COLUMNS:
                v, good = convert(f[header.index(c)], KINDS[c])
                ok &= good
                row.append(v)
            if ok:
                valid.append((name, start, *row))
            else:
                rejected.append((name, start, "bad_value", text))
    return valid, rejected


def lenient(lines_by_file: dict[str, list[tuple[int, str]]]):
    """Rows as the full-refresh loader defines them: by header name when line 1
    names artist, else by catalog position; bad values become null."""
    rows = []
    for name, lines in lines_by_file.items():
        recs = records_of_file(lines)
        first = dict(lines).get(1, "")
        first = first[:-1] if first.endswith("\r") else first
        first = first[1:] if first.startswith("﻿") else first
        header = [h.strip() for h in fields(first)] if first else []
        headed = "artist" in header
        for start, text in recs:
            if headed and start == 1:
                continue
            f = fields(text) if text else [""]
            row = []
            for i, c in enumerate(COLUMNS):
                pos = header.index(c) if headed and c in header else (-1 if headed else i)
                raw = f[pos] if 0 <= pos < len(f) else None
                v, ok = convert(raw, KINDS[c])
                row.append(v if ok else None)
            rows.append(tuple(row))
    return rows
