"""Global order without funnelling rows through one task.

Spark's ``row_number()`` over an unpartitioned window moves every row into a
single partition.  These operators instead range-partition the rows, cut the
lineage (so both passes see identical partitions), count each range, and turn
the per-range counts into offsets.  Only one number per range partition
reaches the driver, a size bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidframe.functions.hashing import uniform
from bidframe.session import cut_lineage

_PID = "_range_pid"
_MID = "_range_mid"


def _order_cols(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def _range_partitions(df: DataFrame) -> int:
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, n)


MIN_ROWS_PER_RANGE = 10_000
MAX_ROWS_PER_RANGE = 1_000_000


def ranges_for(df: DataFrame, rows: int) -> int:
    """Range partitions for ``rows`` rows: the session's shuffle partition
    count, but no fewer than ~10k and no more than ~1M rows per range."""
    base = _range_partitions(df)
    most = max(1, -(-rows // MIN_ROWS_PER_RANGE))
    least = max(1, -(-rows // MAX_ROWS_PER_RANGE))
    return max(least, min(base, most))


def with_row_index(
    df: DataFrame, order_by: Sequence[str | Column], name: str = "row_index", partitions: int | None = None
) -> DataFrame:
    """Adds a contiguous 0-based index in ``order_by`` order (ties must not occur).

    Two passes over a checkpointed, range-partitioned copy: one counts rows per
    range, the other adds the range's offset to the row's position inside its
    range (from ``monotonically_increasing_id``, whose low 33 bits are that
    position).
    """
    order = _order_cols(order_by)
    p = partitions or _range_partitions(df)
    ranged = (
        df.repartitionByRange(p, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    ranged = cut_lineage(ranged)
    counts = ranged.groupBy(_PID).count().collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r[_PID]):
        offsets.append((row[_PID], running))
        running += row["count"]
    spark = df.sparkSession
    off = spark.createDataFrame(offsets or [(0, 0)], "_range_pid int, _offset long")
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (
        ranged.join(F.broadcast(off), _PID)
        .withColumn(name, F.col("_offset") + local)
        .drop(_PID, _MID, "_offset")
    )


def running_sums(
    df: DataFrame,
    order_by: Sequence[str],
    values: Sequence[str],
    group_by: Sequence[str] = (),
    inclusive: bool = True,
    prefix: str = "cum_",
) -> DataFrame:
    """Per-group running sums of ``values`` in ``order_by`` order.

    Rows are range-partitioned on ``group_by + order_by`` so one large group is
    spread over many tasks.  Each task computes sums inside its own range; the
    totals of earlier ranges of the same group (a table of at most
    ranges + groups rows) are added back.  ``inclusive=False`` gives the sum of
    strictly earlier rows.
    """
    keys = list(group_by) + list(order_by)
    p = _range_partitions(df)
    ranged = cut_lineage(df.repartitionByRange(p, *keys).withColumn(_PID, F.spark_partition_id()))
    part_totals = ranged.groupBy(_PID, *group_by).agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    w_prev = Window.partitionBy(*group_by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1) if group_by \
        else Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.select(
        _PID, *group_by, *[F.coalesce(F.sum(f"_t_{v}").over(w_prev), F.lit(0)).alias(f"_o_{v}") for v in values]
    )
    frame_end = Window.currentRow if inclusive else -1
    w_local = (
        Window.partitionBy(_PID, *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    local = ranged.select(
        "*", *[F.coalesce(F.sum(v).over(w_local), F.lit(0)).alias(f"_l_{v}") for v in values]
    )
    # Without groups the offsets table has one row per range partition; with
    # groups it can grow with the number of groups, so the planner decides.
    out = local.join(F.broadcast(offsets) if not group_by else offsets, [_PID, *group_by])
    for v in values:
        out = out.withColumn(f"{prefix}{v}", F.col(f"_l_{v}") + F.col(f"_o_{v}"))
    return out.drop(_PID, *[f"_l_{v}" for v in values], *[f"_o_{v}" for v in values])


def _part_below(value: Column, parts: Sequence[tuple[str, float]]) -> Column:
    expr, limit = F.lit(parts[-1][0]), sum(fraction for _, fraction in parts[:-1])
    for label, fraction in reversed(parts[:-1]):
        expr = F.when(value < F.lit(round(limit, 12)), F.lit(label)).otherwise(expr)
        limit -= fraction
    return expr


def keyed_split(df: DataFrame, key: str, salt: str, parts: Sequence[tuple[str, float]], name: str = "part") -> DataFrame:
    """Adds each row's part, a function of its key and the salt alone.

    No other row matters, so a row never changes part when a table grows.
    Shares deviate from the fractions by about ``1/sqrt(n)``.
    """
    return df.withColumn(name, _part_below(uniform(key, salt), parts))


def numbered_split(df: DataFrame, key: str, salt: str, parts: Sequence[tuple[str, float]], name: str = "part") -> DataFrame:
    """``keyed_split`` for ids that run without gaps and fractions in whole tenths.

    Each ten neighbouring ids are dealt to the ten tenths, turned by a keyed
    offset, so every ten ids hold the exact shares.
    """
    turn = F.floor(uniform(F.floor(F.col(key) / 10).cast("long"), salt) * 10)
    return df.withColumn(name, _part_below(F.pmod(F.col(key) + turn, F.lit(10)) / 10 + 0.05, parts))


def head_split(df: DataFrame, order_by: Sequence[str], fraction: float, name: str = "part") -> DataFrame:
    """Leading ``floor(fraction·n)`` rows in ``order_by`` order are 'test', the rest 'train'."""
    n = df.count()
    cut = int(fraction * n)
    idx = with_row_index(df, order_by, name="_pos", partitions=ranges_for(df, n))
    return idx.withColumn(name, F.when(F.col("_pos") < cut, "test").otherwise("train")).drop("_pos")


def balance_classes(df: DataFrame, label: str, key: str, salt: str = "balance") -> DataFrame:
    """Keeps every row of the smaller class and exactly as many of the larger.

    The larger class is ranked by a keyed uniform of ``key``; its first ``m``
    rows are kept, where ``m`` is the smaller class's count.
    """
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    if len(counts) < 2:
        return df.limit(0)
    (small_label, m), (large_label, _) = sorted(counts.items(), key=lambda kv: (kv[1], kv[0]))[:2]
    small = df.where(F.col(label) == F.lit(small_label))
    large = df.where(F.col(label) == F.lit(large_label)).withColumn("_u", uniform(key, salt))
    kept = with_row_index(large, ["_u", key], name="_rank").where(F.col("_rank") < m).drop("_u", "_rank")
    return small.unionByName(kept)
