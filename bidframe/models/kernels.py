"""NumPy kernels run inside Spark tasks (Arrow batches in, partial sums out).

This module is pure NumPy/PyArrow and is shipped to the Python workers by
value, so executors need nothing installed beyond NumPy and PyArrow.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
from pyspark import cloudpickle

_SQRT2 = math.sqrt(2.0)
_LOG_SQRT_2PI = 0.5 * math.log(2 * math.pi)


@dataclass
class Loss:
    """One model's loss.

    kind: a function of the predictions and labels (arrays) that returns each row's
    loss and its slope in the prediction, or the name of a built-in one:
    ``logistic`` (0/1 target), ``logloss`` (log loss with p clipped to
    [1e-11, 1 − 1e-11], for evaluation only), ``squared`` (``(z − y)²/2``),
    ``censored`` (squared, but zero when ``censored`` and ``z > y``),
    ``censored_abs`` (``|z − y|`` over rows that are not overshot censored rows;
    the mean is over those rows only, for evaluation),
    ``tobit`` (won rows ``−log φ((y − z)/s)``, lost rows ``−log Φ((z − y)/s)``).
    ``target``: if set, the model's label is ``label == target`` (one-vs-rest).
    ``label``: name of the column to learn instead of the design's ``label``.
    ``mask``: name of a 0/1 column; rows with 0 are left out of this model.
    """

    kind: str | Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    target: float | None = None
    mask: str | None = None
    flag: str | None = None
    sigma: float = 1.0
    label: str | None = None
    params: dict = field(default_factory=dict)


def _log_ndtr(t: np.ndarray) -> np.ndarray:
    """log Φ(t), stable in both tails (erfc near the centre, asymptotic series far left)."""
    out = np.empty_like(t)
    far = t < -30.0
    mid = ~far
    erfc = np.frompyfunc(math.erfc, 1, 1)
    out[mid] = np.log(0.5 * erfc(-t[mid] / _SQRT2).astype(float))
    tf = t[far]
    out[far] = -0.5 * tf * tf - np.log(-tf) - _LOG_SQRT_2PI + np.log1p(-1.0 / (tf * tf) + 3.0 / tf ** 4)
    return out


def row_loss(kind, z: np.ndarray, y: np.ndarray, flag: np.ndarray | None, sigma: float):
    """Per-row loss and its derivative in z."""
    if callable(kind):
        return kind(z, y)
    if kind == "logistic":
        loss = np.logaddexp(0.0, -z) + (1.0 - y) * z
        p = 0.5 * (1.0 + np.tanh(0.5 * z))
        return loss, p - y
    if kind == "logloss":
        eps = 1e-11
        p = np.clip(0.5 * (1.0 + np.tanh(0.5 * z)), eps, 1.0 - eps)
        return -(y * np.log(p) + (1.0 - y) * np.log1p(-p)), np.zeros_like(z)
    if kind == "sign_error":
        pred = np.where(z > 0, 1.0, -1.0)
        return (pred != y).astype(float), np.zeros_like(z)
    if kind == "squared":
        r = z - y
        return 0.5 * r * r, r
    if kind == "censored":
        r = z - y
        r = np.where(flag.astype(bool) & (r > 0), 0.0, r)
        return 0.5 * r * r, r
    if kind == "censored_abs":
        r = z - y
        used = ~(flag.astype(bool) & (r > 0))
        return np.where(used, np.abs(r), 0.0), np.zeros_like(z), used.astype(float)
    if kind == "tobit":
        won = flag.astype(bool)
        t_won = (y - z) / sigma
        t_lost = (z - y) / sigma
        loss = np.where(won, 0.5 * t_won * t_won + _LOG_SQRT_2PI, 0.0)
        log_cdf = _log_ndtr(np.where(won, 0.0, t_lost))
        loss = np.where(won, loss, -log_cdf)
        log_pdf = -0.5 * t_lost * t_lost - _LOG_SQRT_2PI
        mills = np.exp(log_pdf - log_cdf)
        dz = np.where(won, -(y - z) / (sigma * sigma), -mills / sigma)
        return loss, dz
    raise ValueError(kind)


def to_blocks(batches, dense: bool, width: int, has_values: bool, extra: list[str]):
    """Arrow batches -> pickled blocks of NumPy arrays (one per batch) for repeated passes."""
    import pickle

    import pyarrow as pa

    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        block = {"n": n, "y": batch.column("label").to_numpy(zero_copy_only=False).astype(float)}
        if dense:
            flat = batch.column("x").flatten().to_numpy(zero_copy_only=False).astype(float)
            block["X"] = flat.reshape(n, width)
        else:
            idx = batch.column("idx")
            offsets = idx.offsets.to_numpy()
            block["idx"] = idx.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            block["rows"] = np.repeat(np.arange(n), np.diff(offsets - offsets[0]))
            block["val"] = (batch.column("val").flatten().to_numpy(zero_copy_only=False).astype(float)
                            if has_values else np.ones(len(block["idx"])))
        block["cols"] = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in extra}
        yield pa.RecordBatch.from_pydict({"block": [pickle.dumps(block, protocol=5)]},
                                         schema=pa.schema([("block", pa.binary())]))


def block_margins(block, W, b):
    if "X" in block:
        return block["X"] @ W.T + b
    n, rows, idx, val = block["n"], block["rows"], block["idx"], block["val"]
    Z = np.empty((n, len(b)))
    for k in range(len(b)):
        Z[:, k] = np.bincount(rows, weights=val * W[k, idx], minlength=n) + b[k]
    return Z


def drawn(keys: np.ndarray, fraction: float, seed: int) -> np.ndarray:
    """Marks about ``fraction`` of the rows; a row's key and the seed alone decide."""
    h = keys.astype(np.int64).view(np.uint64) ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (h ^ (h >> np.uint64(31))) < np.uint64(int(fraction * (2**64 - 1)))


def part_of(block: dict, rows: np.ndarray) -> dict:
    """The marked rows of a block."""
    part = {"n": int(rows.sum()), "y": block["y"][rows], "cols": {c: v[rows] for c, v in block["cols"].items()}}
    if "X" in block:
        return part | {"X": block["X"][rows]}
    kept = rows[block["rows"]]
    return part | {"idx": block["idx"][kept], "val": block["val"][kept], "rows": (np.cumsum(rows) - 1)[block["rows"][kept]]}


def partial_sums(blocks, W, b, losses, width, draw=None):
    """Loss sums, row counts, weight and intercept gradient sums of K models over some blocks.

    ``draw``: (key column, fraction, seed) of the rows to use; None uses all.
    """
    K = W.shape[0]
    g = np.zeros((K, width))
    gb = np.zeros(K)
    lsum = np.zeros(K)
    cnt = np.zeros(K)
    for block in blocks:
        if draw is not None:
            block = part_of(block, drawn(block["cols"][draw[0]], *draw[1:]))
        n = block["n"]
        y = block["y"]
        Z = block_margins(block, W, b)
        for k, spec in enumerate(losses):
            yk = block["cols"][spec.label].astype(float) if spec.label else y
            yk = (yk == spec.target).astype(float) if spec.target is not None else yk
            flag = block["cols"][spec.flag] if spec.flag else None
            out = row_loss(spec.kind, Z[:, k], yk, flag, spec.sigma)
            lk, dz = out[0], out[1]
            used = out[2] if len(out) > 2 else np.ones(n)
            if spec.mask:
                m = block["cols"][spec.mask].astype(float)
                lk, dz, used = lk * m, dz * m, used * m
            cnt[k] += used.sum()
            lsum[k] += lk.sum()
            gb[k] += dz.sum()
            if "X" in block:
                g[k] += block["X"].T @ dz
            elif dz.any():
                g[k] += np.bincount(block["idx"], weights=block["val"] * dz[block["rows"]], minlength=width)
    yield (lsum, cnt, g, gb)


def add_partials(a, b):
    return (a[0] + b[0], a[1] + b[1], a[2] + b[2], a[3] + b[3])


def margins(batches, W, b, dense, width, has_values, keep, names):
    """Per-row ``W·x + b`` for every model, with the ``keep`` columns passed through."""
    import pyarrow as pa

    import pickle

    for batch in batches:
        if batch.num_rows == 0:
            continue
        raw = next(to_blocks([batch], dense, width, has_values, []))
        Z = block_margins(pickle.loads(raw.column("block")[0].as_py()), W, b)
        cols = {c: batch.column(c) for c in keep}
        for k, name in enumerate(names):
            cols[name] = pa.array(Z[:, k], type=pa.float64())
        yield pa.RecordBatch.from_pydict(cols)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
