"""Filtering on a value that is expensive to compute.

Catalyst pushes a ``where`` below the projection that computes the columns it
tests, substituting their expressions. For cheap expressions that is exactly
right. For a JSON parse or a 100-tree forest it means the expression is
evaluated twice - once in the pushed-down filter, once in the projection - and
a forest inlined into a filter also no longer fits in a compiled method.

``keep_rows`` emits each row that passes as a one-element array through
``inline``; a generator is a boundary Catalyst does not push conditions
through, so the expensive columns are computed once, above any cheap filters
and scans that still receive their own pushed-down predicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, condition: Column, columns: Sequence[Column | str] | None = None) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, projected to ``columns`` (default: all)."""
    fields = [F.col(c) if isinstance(c, str) else c for c in (columns if columns is not None else df.columns)]
    return df.select(F.inline(F.when(condition, F.array(F.struct(*fields)))))
