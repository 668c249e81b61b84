"""Lets operators on documents take any further columns, whatever their names."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OWN = ("doc_id", "text", "lang")


def keeps_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Hands all but the columns in ``OWN`` to an operator as one column ``others``, and gives its result the columns of the input."""

    @wraps(operator)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        others = [c for c in docs.columns if c not in OWN]
        fields = [F.col("`" + c.replace("`", "``") + "`").alias(f"f{i}") for i, c in enumerate(others)]
        packed = docs.select(*[c for c in OWN if c in docs.columns], *([F.struct(*fields).alias("others")] if others else []))
        return operator(packed, *args, **kwargs).select(
            *[F.col(c) if c in OWN else F.col(f"others.f{others.index(c)}").alias(c) for c in docs.columns])

    return run
