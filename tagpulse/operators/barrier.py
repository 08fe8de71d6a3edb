"""Evaluating costly column expressions exactly once per row.

Catalyst pushes filters below projections by substituting the projected
expressions into the predicate, so a filter over three fields of one split
line would split the line three more times.  Passing the computed columns
through a generator (``inline`` of a one-element array) keeps them
materialised: predicates over generator output stay above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, drop: tuple[str, ...] = (), **named: Column) -> DataFrame:
    """``df`` without ``drop`` plus the ``named`` columns, each evaluated once per row.

    Only the computed values go through the generator; the other columns sit
    beside it, so columns no consumer needs are still pruned from the scan.
    """
    kept = [F.col(c) for c in df.columns if c not in drop]
    row = F.struct(*[e.alias(n) for n, e in named.items()])
    return df.select(*kept, F.inline(F.array(row)))
