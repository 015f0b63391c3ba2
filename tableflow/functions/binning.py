"""Equal-width bins that agree exactly with NumPy's histogram edges.

Edge ``i`` of ``b`` bins over ``[lo, hi]`` is ``lo + i * ((hi - lo) / b)``, and
the last edge is ``hi`` itself. A value falls in bin ``k`` when ``k`` interior
edges are ``<= value``. Counting edges, rather than dividing by the width,
keeps values that sit exactly on an edge in the bin NumPy puts them in, and
puts the maximum in the last bin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def histogram_range(lo: float | None, hi: float | None) -> tuple[float, float]:
    """Range used for the bins: a constant column widens by 0.5 each way,
    and a column without values uses 0 to 1."""
    if lo is None or hi is None:
        return 0.0, 1.0
    lo, hi = float(lo), float(hi)
    if lo == hi:
        return lo - 0.5, hi + 0.5
    return lo, hi


def bin_edges(lo: float, hi: float, bins: int) -> list[float]:
    """The ``bins + 1`` edges, computed in the same double arithmetic as NumPy."""
    width = (hi - lo) / bins
    edges = [lo + i * width for i in range(bins)]
    edges.append(hi)
    return edges


def bin_guess(col: Column, edges: list[float]) -> Column:
    """First estimate of the bin: the offset divided by the width, clamped.

    Floating-point rounding can put it one bin off near an edge;
    :func:`bin_fix` corrects that against the exact edges.
    """
    bins = len(edges) - 1
    lo, width = edges[0], (edges[-1] - edges[0]) / bins
    raw = F.floor((col - F.lit(lo)) / F.lit(width))
    return F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)).cast("int")


def double_sql(value: float) -> str:
    """SQL text of an exact double literal (Python's repr round-trips)."""
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def edges_array(edges: list[float]) -> Column:
    """The edges as one literal array, built from a single SQL expression."""
    return F.expr("array(" + ", ".join(double_sql(e) for e in edges) + ")")


def bin_fix(col: Column, guess: Column, edges: list[float]) -> Column:
    """Exact bin from a guess that is at most one bin off; null for null."""
    bins = len(edges) - 1
    edge_at = edges_array(edges)
    lower = F.element_at(edge_at, guess + 1)
    upper = F.element_at(edge_at, guess + 2)
    fixed = (
        F.when((guess > 0) & (col < lower), guess - 1)
        .when((guess < bins - 1) & (col >= upper), guess + 1)
        .otherwise(guess)
    )
    return F.when(col.isNotNull(), fixed)


def with_bins(df: DataFrame, columns: dict[str, list[float]], suffix: str = "_bin") -> DataFrame:
    """Add ``<c><suffix>``, the bin of each column for its edges.

    A value equal to an edge lands in the bin that counting the interior
    edges ``<= value`` gives, the last bin also holds the maximum, and the
    work per value is constant. The guess is projected before it is used,
    so each expression is computed once per row.
    """
    guessed = df.select("*", *[bin_guess(F.col(c), e).alias(f"_{c}_guess") for c, e in columns.items()])
    fixed = guessed.select(
        "*", *[bin_fix(F.col(c), F.col(f"_{c}_guess"), e).alias(f"{c}{suffix}") for c, e in columns.items()]
    )
    return fixed.drop(*[f"_{c}_guess" for c in columns])


def usable(col: Column) -> Column:
    """True for values that can be binned: not null, not NaN and finite."""
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))
