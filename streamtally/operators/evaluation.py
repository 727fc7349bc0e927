"""Control over where Catalyst evaluates derived columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame) -> DataFrame:
    """Return ``df`` with its columns evaluated exactly once per row.

    Catalyst pushes a filter below the projections it reads from by
    substituting each column with the expression that defines it.  For a
    column derived through several layers (a parse with an error reason, for
    instance) that substitution copies the whole parse into the filter, which
    then runs twice per row and can exceed the 64 KB limit of generated code.
    Passing the rows through a one-element ``inline`` turns the columns into
    generator output, which filters are not pushed below.  The cost is one
    struct per row inside the same code-generated stage.
    """
    return df.select(evaluate_once(df.columns))


def evaluate_once(names: list[str] | tuple[str, ...]) -> Column:
    """The projection :func:`compute_once` applies, for columns ``names``."""
    return F.inline(F.array(F.struct(*[F.col(c) for c in names])))
