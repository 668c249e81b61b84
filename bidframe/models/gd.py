"""Batch gradient passes for many models over one cached design.

A *design* is built from a DataFrame with a ``label`` column and either a
dense ``x array<double>`` column or sparse ``idx array<int>`` /
``val array<double>`` columns (``val`` may be absent for binary features),
plus any 0/1 or flag columns a loss needs.  It is checkpointed once and
turned into an RDD of NumPy blocks (one per Arrow batch), cached for the many
passes of a solver.

``gradient_pass`` evaluates K models at once: every task computes per-row
loss derivatives on its blocks and accumulates ``Xᵀ·dz``.  Short partial sums
are combined with ``treeAggregate``; long ones are added on the executors, a
range of features in each task, so the driver receives K × d numbers however
many tasks there are.
Weights reach the tasks in the closure when small and as a broadcast
variable otherwise.
"""

from __future__ import annotations

import math
import pickle
from dataclasses import dataclass

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from bidframe.models.kernels import Loss, add_partials, margins, partial_sums, to_blocks
from bidframe.session import cut_lineage

ROWS_PER_PARTITION = 500_000
MIN_ROWS_PER_TASK = 2_000
CLOSURE_LIMIT = 100_000


@dataclass
class Design:
    df: DataFrame
    width: int
    dense: bool
    has_values: bool = True
    tasks: int = 1
    blocks: RDD | None = None


def make_design(df: DataFrame, width: int, dense: bool, has_values: bool = True,
                rows_per_partition: int = ROWS_PER_PARTITION) -> Design:
    """Partitions by size, checkpoints, and caches NumPy blocks for many passes.

    Large inputs get one partition per ``rows_per_partition`` rows; small
    ones are still spread over the cores (down to ``MIN_ROWS_PER_TASK`` rows
    per task) so each pass runs in parallel.
    """
    n = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    parts = max(int(math.ceil(n / rows_per_partition)), min(cores, int(math.ceil(n / MIN_ROWS_PER_TASK))), 1)
    ready = cut_lineage(df.repartition(min(parts, 100_000)))
    feats = {"x"} if dense else {"idx", "val"}
    extra = [f.name for f in ready.schema.fields
             if f.name not in feats | {"label"} and f.dataType.typeName() in ("integer", "long", "double", "boolean")]
    cols = ["label", *(["x"] if dense else ["idx", *(["val"] if has_values else [])]), *extra]

    def build(batches):
        yield from to_blocks(batches, dense, width, has_values, extra)

    blocks = ready.select(*cols).mapInArrow(build, "block binary").rdd.map(lambda r: pickle.loads(r[0]))
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    blocks.count()
    return Design(ready, width, dense, has_values, blocks.getNumPartitions(), blocks)


def _added_by_range(partials: RDD, ranges: int) -> tuple[np.ndarray, ...]:
    """The sum of all partial sums; each task adds one range of the features, in the order of the partitions."""

    def cut(k: int, found):
        for lsum, cnt, g, gb in found:
            for to, part in enumerate(np.array_split(g, ranges, axis=1)):
                yield to, (k, np.column_stack([lsum, cnt, gb, part]))

    def add(found):
        parts = sorted(found, key=lambda x: x[1][0])
        yield parts[0][0], sum(part for _, (_, part) in parts)

    sums = [part for _, part in sorted(partials.mapPartitionsWithIndex(cut).partitionBy(ranges, int).mapPartitions(add).collect(), key=lambda x: x[0])]
    return sums[0][:, 0], sums[0][:, 1], np.concatenate([part[:, 3:] for part in sums], axis=1), sums[0][:, 2]


def gradient_pass(design: Design, W: np.ndarray, b: np.ndarray, losses: list[Loss],
                  draw: tuple[str, float, int] | None = None):
    """Mean loss, mean gradient (weights and intercepts) and row count per model.

    ``draw`` (key column, fraction, seed) uses a random part of the rows, which
    depends on the rows' keys and the seed but not on how they are partitioned.
    """
    W = np.asarray(W, dtype=float)
    b = np.asarray(b, dtype=float)
    K, d = W.shape
    sc = design.blocks.context
    # Only NumPy arrays are broadcast; the loss specs ride in the closure, which
    # is shipped by value, so executors need nothing of this package installed.
    shared = sc.broadcast((W, b)) if W.size * design.tasks > CLOSURE_LIMIT else None
    local = None if shared is not None else (W, b)
    specs = list(losses)

    def run(blocks):
        Wl, bl = shared.value if shared is not None else local
        return partial_sums(blocks, Wl, bl, specs, d, draw)

    if shared is not None and design.tasks > 1:
        lsum, cnt, g, gb = _added_by_range(design.blocks.mapPartitions(run), min(design.tasks, sc.defaultParallelism))
    else:
        zero = (np.zeros(K), np.zeros(K), np.zeros((K, d)), np.zeros(K))
        depth = 1 if design.tasks <= 32 else 2
        lsum, cnt, g, gb = design.blocks.mapPartitions(run).treeAggregate(zero, add_partials, add_partials, depth)
    if shared is not None:
        shared.destroy()
    safe = np.where(cnt > 0, cnt, 1.0)
    return lsum / safe, g / safe[:, None], gb / safe, cnt


def descend(design: Design, losses: list[Loss], iters: int, step, reg=0.0, fit_intercept: bool = False,
            W0=None, b0=None, update: str = "l2", until=None, on_iteration=None,
            fraction: float = 1.0, key: str | None = None, seed: int = 0):
    """Gradient descent for K models; ``step(t)`` gives a per-model step array or scalar.

    ``update``: ``l2`` adds ``λw`` to the gradient (λ per model); ``l1`` soft-thresholds.
    ``until(t, loss, g)`` stops early; ``on_iteration(t, W, b, loss)`` records history.
    With a ``fraction`` below 1, every iteration draws that share of the rows anew by their whole-number column ``key``.
    """
    K, d = len(losses), design.width
    W = np.zeros((K, d)) if W0 is None else np.array(W0, dtype=float)
    b = np.zeros(K) if b0 is None else np.array(b0, dtype=float)
    lam = np.broadcast_to(np.asarray(reg, dtype=float), (K,))[:, None]
    for t in range(1, iters + 1):
        draw = (key, fraction, seed + t) if fraction < 1 else None
        loss, g, gb, _ = gradient_pass(design, W, b, losses, draw)
        if until is not None and until(t, loss, g):
            break
        h = np.broadcast_to(np.asarray(step(t), dtype=float), (K,))[:, None]
        if update == "l2":
            W = W - h * (g + lam * W)
        elif update == "l1":
            v = W - h * g
            W = np.sign(v) * np.maximum(np.abs(v) - h * lam, 0.0)
        else:
            raise ValueError(update)
        if fit_intercept:
            b = b - h[:, 0] * gb
        if on_iteration is not None:
            on_iteration(t, W.copy(), b.copy(), loss)
    return W, b


def score(design: Design, W: np.ndarray, b: np.ndarray, names: list[str], keep: list[str]) -> DataFrame:
    """``W·x + b`` per row for each model (columns ``names``), keeping ``keep`` columns.

    Weights travel as a broadcast variable, never as plan literals.
    """
    W = np.asarray(W, dtype=float)
    b = np.asarray(b, dtype=float)
    sc = design.df.sparkSession.sparkContext
    shared = sc.broadcast((W, b))
    dense, width, has_values = design.dense, design.width, design.has_values
    feats = ["x"] if dense else ["idx", *(["val"] if has_values else [])]
    data = design.df.select(*dict.fromkeys([*keep, *feats]))
    schema = data.select(*keep).schema
    for name in names:
        schema = schema.add(name, "double")

    def run(batches):
        Wl, bl = shared.value
        yield from margins(batches, Wl, bl, dense, width, has_values, keep, names)

    return data.mapInArrow(run, schema)
