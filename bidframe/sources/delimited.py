"""Delimited records held as text lines (quoted CSV, TSV)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSENGER_FIELDS = ["id", "survived", "pclass", "name", "sex", "age", "sibsp", "parch", "ticket", "fare",
                    "cabin", "embarked"]


def parse_quoted_csv(df: DataFrame, fields: Sequence[str], line: str = "line") -> DataFrame:
    """Splits ``line`` as CSV with ``"`` quoting and ``""`` escapes into string fields.

    Quotes are removed; an empty field (quoted or not) and a missing trailing
    field come back as null, so "empty" tests are ``isNull``.
    """
    schema = ", ".join(f"`{f}` string" for f in fields)
    parsed = F.from_csv(F.col(line), schema, {"quote": '"', "escape": '"', "nullValue": "\u0001",
                                              "emptyValue": ""})
    out = df.select("*", parsed.alias("_r"))
    return out.select(*[c for c in df.columns], *[F.nullif(F.col(f"_r.`{f}`"), F.lit("")).alias(f) for f in fields])
