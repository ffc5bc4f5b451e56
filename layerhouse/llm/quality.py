"""Text quality from a sparse ensemble of rules.

Small decision trees are grown over statistics of labelled texts.  Every path
from a root is a rule: a conjunction of comparisons.  A logistic regression
with a lasso penalty keeps the few rules that matter and weighs them, and the
result is a Spark column expression over the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerhouse.llm.batches import hashed_sample, text_slices
from layerhouse.llm.encoding import release_parts

STATISTICS = ("words", "word_length", "repeated", "distinct", "upper", "signs", "bars", "digits", "accents",
              "lines", "stops")

# Labelled texts learned from at most, trees grown, their depth, and the least texts in a leaf.
TRAIN_ROWS, TREES, DEPTH, LEAF = 20_000, 30, 3, 5

# Weight of the lasso penalty per text.
PENALTY = 0.0005

# Score from which a text counts as good.
GOOD = 0.7

_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_ACCENTS = bytes(range(128, 256))
_STOPS = b".,;:?'\"-"
_SIGNS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in _STOPS and c != ord("|"))


def statistics(text: str | None) -> list[float]:
    """The numbers in ``STATISTICS`` for a whole text; shares are of words or of bytes."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(STATISTICS)
    raw, n = text.encode(), len(words)
    share = lambda kind: 1 - len(raw.translate(None, kind)) / len(raw)
    return [float(n), len(raw) / n, sum(map(str.__eq__, words, words[1:])) / n, len(set(words)) / n ** 0.8,
            share(_UPPER), share(_SIGNS), raw.count(b"|") / n, share(_DIGITS), share(_ACCENTS),
            (raw.count(b"\n") + 1) / n, share(_STOPS)]


def with_statistics(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with a struct column ``name`` of the statistics of every whole text."""
    kind = "struct<" + ",".join(f"{s}: double" for s in STATISTICS) + ">"

    def run(batches):
        release_parts()
        for batch in batches:
            for rows in text_slices(batch, text):
                table = np.array([statistics(t) for t in rows.column(text).to_pylist()]).reshape(-1, len(STATISTICS))
                made = pa.StructArray.from_arrays([pa.array(c) for c in table.T], names=list(STATISTICS))
                yield pa.RecordBatch.from_arrays([*rows.columns, made], names=[*rows.schema.names, name])

    schema = df.select("*", F.lit(None).cast(kind).alias(name)).schema
    return df.mapInArrow(run, schema)


# A comparison (statistic, above, cut) and a rule: comparisons that must all hold.
Comparison = tuple[int, bool, float]
Rule = tuple[Comparison, ...]


@dataclass
class QualityModel:
    """Weighted rules; ``base`` is the score's log-odds when no rule holds."""

    rules: list[tuple[Rule, float]]
    base: float

    def column(self, stats: Column) -> Column:
        """The probability of good quality as an expression over a statistics struct."""
        total = F.lit(self.base)
        for rule, weight in self.rules:
            holds = F.lit(True)
            for k, above, cut in rule:
                value = stats[STATISTICS[k]]
                holds = holds & (value > cut if above else value <= cut)
            total = total + F.when(holds, F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def grow_rules(x: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> set[Rule]:
    """The paths of one tree grown on a resample of the rows with half of the statistics at each split."""
    rows = rng.integers(len(y), size=len(y))
    found: set[Rule] = set()
    open_ = [((), rows)]
    while open_:
        path, rows = open_.pop()
        if path:
            found.add(tuple(sorted(path)))
        good = y[rows].sum()
        if len(path) == DEPTH or len(rows) < 2 * LEAF or good in (0, len(rows)):
            continue
        best = (np.inf, 0, 0.0)
        for k in rng.choice(x.shape[1], size=(x.shape[1] + 1) // 2, replace=False):
            order = np.argsort(x[rows, k], kind="stable")
            value, label = x[rows[order], k], np.cumsum(y[rows[order]])
            left = np.arange(1, len(rows))
            able = (value[1:] > value[:-1]) & (left >= LEAF) & (len(rows) - left >= LEAF)
            if not able.any():
                continue
            a, b = label[:-1] / left, (good - label[:-1]) / (len(rows) - left)
            impurity = np.where(able, left * a * (1 - a) + (len(rows) - left) * b * (1 - b), np.inf)
            at = int(impurity.argmin())
            best = min(best, (float(impurity[at]), int(k), float((value[at] + value[at + 1]) / 2)))
        if best[0] < np.inf:
            _, k, cut = best
            above = x[rows, k] > cut
            open_ += [((*path, (k, False, cut)), rows[~above]), ((*path, (k, True, cut)), rows[above])]
    return found


def holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    out = np.ones(len(x), dtype=bool)
    for k, above, cut in rule:
        out &= (x[:, k] > cut) == above
    return out


def fit(x: np.ndarray, y: np.ndarray, seed: int = 0) -> QualityModel:
    """Grow trees, then fit lasso logistic weights to their rules by accelerated proximal gradient steps."""
    if len(y) == 0:
        return QualityModel([], 0.0)
    mean = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(mean / (1 - mean)))
    rng = np.random.default_rng(seed)
    rules = sorted(set().union(*(grow_rules(x, y, rng) for _ in range(TREES))))
    if not rules:
        return QualityModel([], base)
    table = np.stack([holds(r, x) for r in rules], axis=1).astype(np.float64)
    table = np.column_stack([table, np.ones(len(y))])
    weight = np.append(np.zeros(len(rules)), base)
    ahead, t = weight.copy(), 1.0
    v = rng.normal(size=table.shape[1])
    for _ in range(20):
        v = table.T @ (table @ v)
        v /= np.linalg.norm(v)
    step = 4 * len(y) / np.linalg.norm(table.T @ (table @ v))
    for _ in range(1500):
        chance = 1 / (1 + np.exp(-table @ ahead))
        new = ahead - step * (table.T @ (chance - y)) / len(y)
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - step * PENALTY, 0)
        later = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead = new + (t - 1) / later * (new - weight)
        weight, t = new, later
    return QualityModel([(r, float(w)) for r, w in zip(rules, weight) if w], float(weight[-1]))


def learn_quality(rows: DataFrame, stats: str, label: str = "quality", limit: int = TRAIN_ROWS,
                  seed: int = 0) -> QualityModel:
    """Learn from at most ``limit`` rows with statistics and a 0/1 label, chosen by a hash of the statistics."""
    chosen = rows.where(F.col(label).isin(0, 1)).select(F.col(label).alias("y"), F.col(stats).alias("s"))
    chosen = hashed_sample(chosen, limit, "s", "y").collect()
    x = np.array([list(r.s) for r in chosen], dtype=np.float64).reshape(-1, len(STATISTICS))
    return fit(x, np.array([r.y for r in chosen], dtype=np.float64), seed)


def score_quality(rows: DataFrame, stats: str, model: QualityModel, key: str = "doc_id",
                  good: float = GOOD) -> DataFrame:
    """``key, score, predicted`` for every row with statistics; an empty or null text has a score too."""
    return rows.select(key, model.column(F.col(stats)).alias("score")).withColumn(
        "predicted", (F.col("score") >= good).cast("int"))


def keep_good(documents: DataFrame, model: QualityModel, text: str = "text", good: float = GOOD) -> DataFrame:
    """Rows whose text scores ``good`` or more; all columns stay as they are."""
    name = "statistics"
    while name in documents.columns:
        name += "_"
    return with_statistics(documents, text, name).where(model.column(F.col(name)) >= good).drop(name)
