"""Keyed pseudo-random numbers.

``uniform(key, salt)`` maps a key to [0, 1) from the first 32 bits of the MD5
of ``"<key>:<salt>"``.  It depends only on the key, so a split or a sample made
with it does not change with partitioning, row order or re-delivery of a row,
and it can be recomputed in any SQL engine that has MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def uniform(key: Column | str, salt: str) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(k.cast("string"), F.lit(f":{salt}")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def uniform_sql(key_sql: str, salt: str) -> str:
    """The same number as a DuckDB expression, for SQL checks of a split."""
    return f"(cast('0x' || substr(md5(cast({key_sql} AS varchar) || ':{salt}'), 1, 8) AS bigint) / 4294967296.0)"
