"""Decision trees (``pyspark.ml``) and readable leaf rules.

``leaf_rules`` reads the fitted tree's text dump into one rule per leaf (the
conditions from the root, with feature names), and ``leaf_rule_column``
turns those rules into a ``CASE`` expression so rows are labelled with their
leaf's rule by Spark itself.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COND = re.compile(r"^(If|Else) \(feature (\d+) (<=|>|in|not in) (.+)\)$")


def nominal_features(df: DataFrame, cols: Sequence[str], levels: Sequence[int], names: Sequence[str],
                     out: str = "features") -> DataFrame:
    """Assembles ``cols`` into a vector marked as categorical with ``levels`` values each."""
    assembled = VectorAssembler(inputCols=list(cols), outputCol=out).transform(df)
    meta = {"ml_attr": {"attrs": {"nominal": [
        {"idx": i, "name": n, "vals": [str(v) for v in range(k)]} for i, (n, k) in enumerate(zip(names, levels))
    ]}, "num_attrs": len(cols)}}
    return assembled.withColumn(out, F.col(out).alias(out, metadata=meta))


def fit_tree_classifier(train: DataFrame, depth: int = 4, bins: int = 32, seed: int = 7):
    return DecisionTreeClassifier(maxDepth=depth, maxBins=bins, impurity="gini", seed=seed).fit(train)


def leaf_rules(debug_string: str) -> list[list[tuple[int, str, str]]]:
    """Conditions from the root to every leaf, in the dump's order."""
    rules, stack = [], []
    for raw in debug_string.splitlines()[1:]:
        text = raw.strip()
        if not text:
            continue
        depth = (len(raw) - len(raw.lstrip(" "))) // 1
        m = _COND.match(text)
        if m:
            while stack and stack[-1][0] >= depth:
                stack.pop()
            stack.append((depth, (int(m.group(2)), m.group(3), m.group(4))))
        elif text.startswith("Predict"):
            rules.append([c for _, c in stack])
    return rules


def _condition(vec_cols: Sequence[Column], feature: int, op: str, arg: str) -> Column:
    x = vec_cols[feature]
    if op in ("in", "not in"):
        vals = [float(v) for v in arg.strip("{}").split(",") if v.strip()]
        c = x.isin(vals)
        return c if op == "in" else ~c
    v = float(arg)
    return x <= v if op == "<=" else x > v


def rule_text(rule, names: Sequence[str]) -> str:
    parts = []
    for feature, op, arg in rule:
        parts.append(f"{names[feature]} {op} {arg}")
    return " and ".join(parts) if parts else "all"


def leaf_rule_column(model, cols: Sequence[str], names: Sequence[str]) -> Column:
    """A ``CASE`` that gives each row the text of the leaf it reaches."""
    vec_cols = [F.col(c).cast("double") for c in cols]
    expr = None
    for rule in leaf_rules(model.toDebugString):
        cond = F.lit(True)
        for feature, op, arg in rule:
            cond = cond & _condition(vec_cols, feature, op, arg)
        text = F.lit(rule_text(rule, names))
        expr = F.when(cond, text) if expr is None else expr.when(cond, text)
    return expr


def feature_names_in_dump(debug_string: str, names: Sequence[str]) -> str:
    """The dump with ``feature i`` replaced by names, matching whole indices only."""
    return re.sub(r"feature (\d+)\b", lambda m: names[int(m.group(1))], debug_string)


