"""Text normalisation expressions for artist names, titles and genre tags.

Everything here is a Spark Column expression evaluated in the JVM. Spark SQL
has no Unicode normalisation function, so NFC composition calls the ICU
normaliser that ships with Spark (it backs Spark's collations) through
``reflect``. Only values with non-ASCII characters take that call: ASCII
text is already in NFC form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex for white space at either end of a string. \s covers the ASCII
# blanks; \p{Z} adds Unicode separators such as the no-break space.
_EDGE_BLANKS = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def nfc(col: Column) -> Column:
    """Unicode NFC form of a string column; null stays null."""
    composed = F.call_function(
        "reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), col, F.lit(False)
    )
    return F.when(col.rlike(r"[^\x00-\x7F]"), composed).otherwise(col)


def strip_blanks(col: Column) -> Column:
    """Remove white space from both ends of a string."""
    return F.regexp_replace(col, _EDGE_BLANKS, "")


def normalized_key(col: Column) -> Column:
    """Comparison key for names: NFC form, trimmed, lower-cased; null stays null."""
    return F.lower(strip_blanks(nfc(col)))


def genre_tags(col: Column) -> Column:
    """Distinct tags of a multi-genre string.

    The text is split at commas, each piece trimmed and lower-cased, and empty
    pieces dropped. A null genre gives an empty array, so a row without tags
    simply contributes nothing when the array is exploded.
    """
    pieces = F.transform(F.split(F.coalesce(col, F.lit("")), ","), lambda p: F.lower(strip_blanks(p)))
    return F.array_distinct(F.filter(pieces, lambda p: p != F.lit("")))


def genre_normal_form(col: Column) -> Column:
    """Canonical spelling of a genre string: its sorted tags joined by ', '."""
    return F.array_join(F.array_sort(genre_tags(col)), ", ")
