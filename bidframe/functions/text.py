"""Text forms of values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_number(c: Column) -> Column:
    """Shortest plain decimal text of a double (Spark's form, but never the exponent form)."""
    s = c.cast("string")
    plain = F.regexp_replace(F.regexp_replace(c.cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ".0")
    return F.when(s.contains("E"), plain).otherwise(s)




def number(c: Column) -> Column:
    """The double a decimal text stands for, else null; suffixes as in ``1d`` and words like ``Infinity`` are no numbers."""
    return F.when(c.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), c.try_cast("double"))
