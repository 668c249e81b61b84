"""Row selection on columns that are expensive to compute.

Catalyst pushes a filter below the projection that computes its column and
substitutes the column's expression into the predicate.  For a column derived
from parsed JSON that means the document is parsed again inside the filter,
once per reference, and, when the scan was just spread over more tasks, in
the scan's few tasks instead of all of them.  ``keep_where`` selects rows
through a generator (``inline`` of a zero-or-one element array): predicates
are never pushed below a generator, so the projection runs once per row, in
parallel, and the selection happens after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, flag: str, keep_null: bool = False) -> DataFrame:
    """Rows whose boolean column ``flag`` is true (or null, with ``keep_null``)."""
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])

    def wanted(r):
        return r[flag].isNull() if keep_null else F.coalesce(r[flag], F.lit(False))

    return df.select(F.inline(F.filter(F.array(row), wanted)))
