"""Toxicity of texts by gradient-boosted trees over a few dense features.

Insults are learned, not listed: beginnings of words that stand in toxic texts
far more often than chance allows form a lexicon, whatever the language.  A
text's features are how densely such words occur, how close they stand to a
second person, and its rates of capitals, punctuation and disguised words.
Boosted trees turn them into a margin, and isotonic regression turns the
margin into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.llm.batches import hashed_sample, map_texts, store, text_slices

# Labelled texts learned from at most, and the parts they are split into for honest features and calibration.
TRAIN_ROWS, FOLDS = 20_000, 4

# Lexicon entries: shortest and longest beginning of a word, least evidence (log-likelihood ratio) and toxic
# share, the share from which an entry counts as strong, and the most entries kept, by evidence.
SHORTEST, LONGEST, EVIDENCE, SHARE, STRONG, ENTRIES = 4, 10, 12.0, 0.5, 0.85, 20_000

# Boosted trees: their number, depth, step, bins of a feature, weight of the penalty, least rows' weight in a leaf.
TREES, DEPTH, STEP, BINS, PENALTY, LEAF = 120, 3, 0.1, 64, 1.0, 1.0

# Score from which a text counts as toxic.
TOXIC = 0.5

# Words kept with their marks by one process.
KEPT_WORDS = 300_000

# Words addressing a second person in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself ur du dich dir dein deine euch ihr tu toi ton vous votre vos "
                          "usted ustedes tú ti tuyo vosotros".split())

# Digits and signs written in place of letters.
DISGUISES = str.maketrans("013457@$!", "oieastasi")

FEATURES = ("strong", "weak", "hits", "near_second", "second", "disguised", "shouted", "capitals", "marks", "signs", "words")

_STRONG, _WEAK, _SECOND, _DISGUISED, _SHOUTED = 1, 2, 4, 8, 16
_CAPITALS = bytes(range(65, 91))
_MARKS = b"!?"
_SIGNS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in b"!?.,;:'\"-")


def plain_form(word: str) -> tuple[str, bool]:
    """A word in small letters without signs around it, and whether letters inside were disguised."""
    start, end = 0, len(word)
    while start < end and not word[start].isalnum():
        start += 1
    while start < end and not word[end - 1].isalnum():
        end -= 1
    word = word[start:end].lower()
    if word.isalpha() or not any(c.isalpha() for c in word):
        return word, False
    plain = "".join(c for c in word.translate(DISGUISES) if c.isalpha())
    return plain, plain != word.replace("'", "").replace("’", "").replace("-", "")


def beginnings(word: str) -> list[str]:
    """The keys under which a plain word is looked up: its beginnings, and itself with an end mark."""
    return [word + "$", *(word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1))] if word else []


class Marks(dict):
    """What each word tells, as bits, worked out when it is first seen."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> int:
        plain, disguised = plain_form(word)
        share = max((self.lexicon.get(b, 0.0) for b in beginnings(plain)), default=0.0)
        marks = (_STRONG if share >= STRONG else _WEAK if share else 0) | (_SECOND if plain in SECOND_PERSON else 0)
        marks |= (_DISGUISED if disguised else 0) | (_SHOUTED if len(word) > 2 and word.isupper() else 0)
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = marks
        return marks


def features(text: str | None, marks: Marks) -> list[float]:
    """The numbers in ``FEATURES`` for a whole text: rates per word or byte, and capped counts on a log scale."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    raw, n = text.encode(errors="replace"), len(words)
    found = np.fromiter(map(marks.__getitem__, words), np.uint8, n)
    strong, second = found & _STRONG != 0, found & _SECOND != 0
    near = np.zeros(n, dtype=bool)
    for step in (1, 2, 3):
        near[step:] |= second[:-step]
        near[:-step] |= second[step:]
    hits = strong | (found & _WEAK != 0)
    rate = lambda kind: 1 - len(raw.translate(None, kind)) / len(raw)
    return [strong.mean(), (found & _WEAK != 0).mean(), np.log1p(strong.sum()), (hits & near).mean(), second.mean(),
            (found & _DISGUISED != 0).mean(), (found & _SHOUTED != 0).mean(), rate(_CAPITALS), rate(_MARKS),
            rate(_SIGNS), np.log1p(n)]


# One split tree in heap order: feature and cut of inner nodes (rows above go right), values of the leaves.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray]


def grow(binned: np.ndarray, cuts: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[Tree, np.ndarray]:
    """Fit one tree to first and second derivatives of the loss; also returns its value for every row."""
    rows, kinds = binned.shape
    inner = 2 ** DEPTH - 1
    feature, cut, node = np.zeros(inner, dtype=int), np.full(inner, np.inf), np.zeros(rows, dtype=int)
    columns = np.arange(kinds) * BINS
    for level in range(DEPTH):
        first, width = 2 ** level - 1, 2 ** level
        place = ((node - first)[:, None] * (kinds * BINS) + columns + binned).ravel()
        sums = [np.bincount(place, np.repeat(v, kinds), width * kinds * BINS).reshape(width, kinds, BINS).cumsum(axis=2)
                for v in (slope, curve)]
        g, h = sums
        whole_g, whole_h = g[:, :1, -1:], h[:, :1, -1:]
        gain = g ** 2 / (h + PENALTY) + (whole_g - g) ** 2 / (whole_h - h + PENALTY) - whole_g ** 2 / (whole_h + PENALTY)
        gain[(h < LEAF) | (whole_h - h < LEAF)] = -np.inf
        best = gain.reshape(width, -1).argmax(axis=1)
        for k, at in enumerate(best):
            if gain[k].flat[at] > 1e-9:
                feature[first + k], bin_ = divmod(int(at), BINS)
                cut[first + k] = cuts[feature[first + k], bin_]
        limit = np.where(np.isfinite(cut[node]), best[node - first] % BINS, BINS)
        node = 2 * node + 1 + (binned[np.arange(rows), feature[node]] > limit)
    leaf = node - inner
    total = [np.bincount(leaf, v, inner + 1) for v in (slope, curve)]
    value = -STEP * total[0] / (total[1] + PENALTY)
    return (feature, cut, value), value[leaf]


def boost(x: np.ndarray, y: np.ndarray) -> tuple[float, list[Tree]]:
    """A starting margin and trees that lower the logistic loss one after another."""
    mean = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(mean / (1 - mean)))
    if len(y) < 2 or y.min() == y.max():
        return start, []
    # A row falls in the first bin whose cut it doesn't exceed; the last bin has none.
    cuts = np.quantile(x, np.arange(1, BINS) / BINS, axis=0, method="lower").T
    binned = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T)], axis=1)
    cuts = np.column_stack([cuts, np.full(len(cuts), np.inf)])
    margin, trees = np.full(len(y), start), []
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-margin))
        tree, value = grow(binned, cuts, chance - y, chance * (1 - chance))
        trees.append(tree)
        margin += value
    return start, trees


def margins(x: np.ndarray, start: float, trees: list[Tree]) -> np.ndarray:
    rows, total = np.arange(len(x)), np.full(len(x), start)
    for feature, cut, value in trees:
        node = np.zeros(len(x), dtype=int)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
        total += value[node - len(feature)]
    return total


def isotonic(margin: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best non-decreasing chances over ``margin`` as points to interpolate between, by pooling neighbours."""
    order = np.argsort(margin, kind="stable")
    blocks: list[list[float]] = []  # sum of margins, sum of labels, rows
    values, index = np.unique(margin[order], return_inverse=True)
    rows = np.bincount(index)
    for value, good, n in zip(values, np.bincount(index, y[order]), rows):
        blocks.append([value * n, good, n])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    table = np.array(blocks)
    return table[:, 0] / table[:, 2], table[:, 1] / table[:, 2]


@dataclass
class ToxicityModel:
    lexicon: dict[str, float] = field(default_factory=dict)
    start: float = 0.0
    trees: list[Tree] = field(default_factory=list)
    points: np.ndarray = field(default_factory=lambda: np.zeros(1))
    chances: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def scores(self, x: np.ndarray) -> np.ndarray:
        return np.interp(margins(x, self.start, self.trees), self.points, self.chances)


def _lexicon(counts: dict[str, np.ndarray], texts: np.ndarray) -> dict[str, float]:
    """Entries whose toxic share is high and no chance; counts are of clean and toxic texts."""
    if not texts.all():
        return {}
    usual = texts[1] / texts.sum()
    found = {}
    for entry, (clean, toxic) in counts.items():
        n = clean + toxic
        if toxic and toxic / n >= SHARE and toxic / n > usual:
            evidence = toxic * np.log(toxic / n / usual)
            if clean:
                evidence += clean * np.log(clean / n / (1 - usual))
            if evidence >= EVIDENCE:
                found[entry] = toxic / n
    return found


def _count_beginnings(rows: DataFrame) -> DataFrame:
    """``entry, fold, clean, toxic``: training texts holding each beginning of a word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                seen: Counter = Counter()
                for text, fold_, y in zip(*(part.column(n).to_pylist() for n in ("text", "fold", "y"))):
                    plain = {plain_form(w)[0] for w in set((text or "").split())}
                    seen.update((b, fold_, y) for b in {b for w in plain for b in beginnings(w)})
                columns = zip(*((e, f, n * (1 - y), n * y) for (e, f, y), n in seen.items())) if seen else [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int64(), pa.int64()))],
                    names=["entry", "fold", "clean", "toxic"])

    return rows.mapInArrow(count, "entry string, fold int, clean long, toxic long").groupBy("entry", "fold").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def learn_toxicity(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "toxic", limit: int = TRAIN_ROWS) -> ToxicityModel:
    """Learn from at most ``limit`` texts with a 0/1 label, chosen by a hash of their key.

    Features of a training text use a lexicon counted without its own part of
    the texts, and calibration uses margins of trees grown without that part.
    Without a toxic or without a clean text, every score is the share of toxic ones.
    """
    chosen = hashed_sample(labels.where(F.col(label).isin(0, 1)).select(
        F.col(key).alias("id"), F.col(label).cast("int").alias("y")), limit, "id")
    fold_ = F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(FOLDS)).cast("int")
    texts = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    # At most TRAIN_ROWS rows of two numbers: small enough for every task.
    rows = store(texts.join(F.broadcast(chosen), "id").select("text", "y", fold_.alias("fold")), "toxicity-training")
    sizes = np.zeros((FOLDS, 2), dtype=np.int64)
    for r in rows.groupBy("fold", "y").count().collect():
        sizes[r.fold, r.y] = r["count"]
    if not sizes.sum():
        return ToxicityModel()

    usual = sizes.sum(axis=0)[1] / sizes.sum()
    whole = F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    counted = store(_count_beginnings(rows), "beginnings")
    likely = counted.groupBy("entry").agg(*whole).where(
        (F.col("toxic") >= 2) & (F.col("toxic") >= SHARE * 0.8 * (F.col("toxic") + F.col("clean")))).orderBy(
        F.col("toxic") * F.log(F.col("toxic") / (F.col("toxic") + F.col("clean")) / F.lit(float(usual or 1))),
        "entry", ascending=[False, True]).limit(ENTRIES)
    counts: dict[str, np.ndarray] = {}
    for r in counted.join(F.broadcast(likely.select("entry")), "entry").collect():
        counts.setdefault(r.entry, np.zeros((FOLDS, 2), dtype=np.int64))[r.fold] += (r.clean, r.toxic)
    without = [_lexicon({e: c.sum(axis=0) - c[f] for e, c in counts.items()}, sizes.sum(axis=0) - sizes[f])
               for f in range(FOLDS)]

    def measure(part: pa.RecordBatch, marks: list[Marks]) -> dict:
        folds = part.column("fold").to_pylist()
        return {"x": [features(t, marks[f]) for t, f in zip(part.column("text").to_pylist(), folds)],
                "y": part.column("y"), "fold": part.column("fold")}

    table = map_texts(rows, "text", measure, "x array<double>, y int, fold int",
                      lambda: [Marks(lexicon) for lexicon in without]).collect()
    table.sort(key=lambda r: (r.fold, r.y, r.x))
    x, y, fold = np.array([r.x for r in table]), np.array([r.y for r in table], float), np.array([r.fold for r in table])
    unseen = np.empty(len(y))
    for f in range(FOLDS):
        if (fold == f).any():
            unseen[fold == f] = margins(x[fold == f], *boost(x[fold != f], y[fold != f]))
    start, trees = boost(x, y)
    points, chances = isotonic(unseen, y) if trees else (np.zeros(1), np.array([y.mean()]))
    return ToxicityModel(_lexicon({e: c.sum(axis=0) for e, c in counts.items()}, sizes.sum(axis=0)), start, trees,
                         points, chances)


def score_toxicity(documents: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text",
                   toxic: float = TOXIC) -> DataFrame:
    """``key, score, predicted`` for every row, from its whole text; an empty or null text has a score too."""
    def run(part: pa.RecordBatch, marks: Marks) -> dict:
        scores = model.scores(np.array([features(t, marks) for t in part.column("text").to_pylist()]))
        return {key: part.column("key"), "score": scores, "predicted": pa.array(scores >= toxic).cast(pa.int32())}

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return map_texts(rows, "text", run, f"{key} {documents.schema[key].dataType.simpleString()}, score double, "
                     "predicted int", lambda: Marks(model.lexicon))
