"""Language of documents from a linear-chain conditional random field over their words.

Every word gets a score for each language from its beginnings, endings, letter
n-grams and its place in a lexicon; learned transition scores say how likely a
text changes language between two words.  The forward-backward algorithm
turns both into the probability of each language at each word, so passages in
another language are told apart.  A document's language is the one with the
largest mean probability over its words.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from layerhouse.llm.batches import map_texts, text_slices
from layerhouse.llm.encoding import release_parts

UNKNOWN = "und"

# Labelled documents learned from for each language, and the least share of all those a feature is in (one in so many).
TRAIN_DOCUMENTS, LEXICON_SHARE = 200, 250

# Features kept, words in a training sequence, sequences in a step, and steps.
FEATURES, SEQUENCE, SEQUENCES, STEPS = 40_000, 48, 64, 120

# Words whose scores are kept by one process, and words in one block of the forward-backward pass.
KEPT_WORDS, CHAIN = 1_000_000, 128

_LETTERS = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[str]:
    """Features of a lower-case word of letters: lexicon entry, beginning, ending, n-grams with the word's edges."""
    edged = f"<{word}>"
    return ["=" + word, "^" + word[:3], "$" + word[-3:], *[edged[i:i + 3] for i in range(len(word))]]


@dataclass
class LanguageModel:
    """Feature weights, transition and start scores for each of ``languages``."""

    languages: list[str]
    features: dict[str, int]
    weights: np.ndarray
    change: np.ndarray
    start: np.ndarray
    words: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray | None = None

    def __getstate__(self):
        return {**self.__dict__, "words": {}, "scores": None}

    def score_words(self, words: list[str]) -> np.ndarray:
        """Language scores of lower-case words of letters."""
        found = [word_features(w) for w in words]
        if not found:
            return np.zeros((0, len(self.languages)))
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        # Features that weren't learned take the row of zeros after the last one.
        unknown = len(self.weights)
        rows = np.fromiter(map(self.features.get, chain.from_iterable(found), repeat(unknown)), dtype=np.int64,
                           count=sizes.sum())
        weights = np.vstack([self.weights, np.zeros(len(self.languages))])
        return np.add.reduceat(weights[rows], np.cumsum(sizes) - sizes)

    def _rows(self, tokens: list[str]) -> np.ndarray:
        """Rows of ``scores`` for tokens, -1 for those without a letter."""
        if self.scores is None or len(self.words) > KEPT_WORDS:
            self.words, self.scores = {}, np.zeros((0, len(self.languages)))
        new = list(set(tokens).difference(self.words))
        letters = [t.lower() if t.isascii() and t.isalpha() else "".join(_LETTERS.findall(t.lower())) for t in new]
        distinct = list({w for w in letters if w}.difference(self.words))
        row = {w: len(self.scores) + i for i, w in enumerate(distinct)}
        self.scores = np.concatenate([self.scores, self.score_words(distinct)])
        self.words |= row
        self.words.update((t, self.words[w] if w else -1) for t, w in zip(new, letters))
        return np.fromiter(map(self.words.__getitem__, tokens), dtype=np.int64, count=len(tokens))

    def _chances(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word with a letter: its text, the probability of each language, and whether any feature is known."""
        split = pc.utf8_split_whitespace(pa.array(texts, pa.string()))
        words = split.flatten().dictionary_encode()
        rows = self._rows(words.dictionary.to_pylist())[words.indices.to_numpy()]
        length = pc.fill_null(pc.list_value_length(split), 0).to_numpy()
        document = np.repeat(np.arange(len(split)), length)[rows >= 0]
        scores = self.scores[rows[rows >= 0]]
        if not len(scores):
            return document, scores, np.zeros(0, dtype=bool)
        start = np.append(True, document[1:] != document[:-1])
        return document, marginals(scores, start, self.change, self.start), scores.any(axis=1)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each whole text and its mean probability over the words."""
        document, chance, _ = self._chances(texts)
        best, score = np.full(len(texts), -1), np.zeros(len(texts))
        if len(document):
            at = np.flatnonzero(np.append(True, document[1:] != document[:-1]))
            mean = np.add.reduceat(chance, at) / np.diff(np.append(at, len(document)))[:, None]
            best[document[at]], score[document[at]] = mean.argmax(axis=1), mean.max(axis=1)
        return [UNKNOWN if b < 0 else self.languages[b] for b in best], np.clip(score, 0, 1)

    def spans(self, texts: list[str | None]) -> list[list[dict]]:
        """Runs of words in one language for each whole text."""
        out = []
        for text in texts:
            words = (text or "").split()
            lettered = np.flatnonzero(self._rows(words) >= 0) if words else np.zeros(0, np.int64)
            label = self._chances([text])[1].argmax(axis=1) if len(lettered) else lettered
            turns = np.flatnonzero(np.append(True, label[1:] != label[:-1])) if len(label) else lettered
            first = [0, *lettered[turns[1:]].tolist()]
            out.append([{"language": self.languages[label[t]], "first_word": a, "last_word": b - 1}
                        for t, a, b in zip(turns, first, [*first[1:], len(words)])])
        return out

    def fits(self, texts: list[str | None]) -> np.ndarray:
        """How well the words of each whole text fit learned languages, whichever each is in; 0 if none is known.

        It is the mean over the words of their likeliest language's
        probability.  With nothing learned, every text with a letter fits.
        """
        document, chance, known = self._chances(texts)
        words = np.bincount(document, minlength=len(texts))
        if not self.features:
            return (words > 0).astype(np.float64)
        fit = np.bincount(document, chance.max(axis=1), len(texts)) / np.maximum(words, 1)
        return np.where(np.bincount(document, known, len(texts)) > 0, fit, 0.0)


def _sums(table: np.ndarray, rows: list[list[int]]) -> np.ndarray:
    """For each list of row numbers, the sum of those rows of ``table``."""
    sizes = np.fromiter(map(len, rows), dtype=np.int64, count=len(rows))
    out = np.zeros((len(rows), table.shape[1]))
    if sizes.sum():
        flat = np.fromiter((r for x in rows for r in x), dtype=np.int64, count=sizes.sum())
        starts = np.cumsum(sizes) - sizes
        out[sizes > 0] = np.add.reduceat(table[flat], starts[sizes > 0])
    return out


def marginals(scores: np.ndarray, start: np.ndarray, change: np.ndarray, first: np.ndarray,
              changes: np.ndarray | None = None) -> np.ndarray:
    """Probability of each label at each word, for many sequences laid end to end.

    ``start`` marks the first word of each sequence.  ``changes``, if given,
    gets the expected number of each pair of neighbouring labels added.  The words are cut into
    blocks handled side by side: a first pass finds how each block carries
    probabilities from end to end, which gives the values at its edges.
    """
    n, k = scores.shape
    blocks = -(-n // CHAIN)
    # The blocks come last in every array, so that each step works on long rows.
    emit = np.ones((blocks * CHAIN, k))
    emit[:n] = np.exp(scores - scores.max(axis=1, keepdims=True))
    emit = np.ascontiguousarray(emit.reshape(blocks, CHAIN, k).transpose(1, 2, 0))
    fresh = np.ones(blocks * CHAIN, dtype=bool)
    fresh[:n] = start
    fresh = np.ascontiguousarray(fresh.reshape(blocks, CHAIN).T)
    move, begin = np.exp(change - change.max()), np.exp(first - first.max())[:, None]

    through = np.repeat(np.eye(k)[:, :, None], blocks, axis=2)
    for t in range(CHAIN):
        after = move.T @ through
        new = np.flatnonzero(fresh[t])
        if len(new):
            after[:, :, new] = through[:, :, new].sum(axis=1, keepdims=True) * begin
        through = after * emit[t]
        through /= through.max(axis=(0, 1))
    left, right = np.ones((k, blocks)), np.ones((k, blocks))
    for b in range(1, blocks):
        edge = left[:, b - 1] @ through[:, :, b - 1]
        left[:, b] = edge / edge.sum()
    for b in range(blocks - 1, 0, -1):
        edge = through[:, :, b] @ right[:, b]
        right[:, b - 1] = edge / edge.sum()

    forward = np.empty((CHAIN, k, blocks))
    a = left
    for t in range(CHAIN):
        a = np.where(fresh[t], begin, move.T @ a) * emit[t]
        a /= a.sum(axis=0)
        forward[t] = a
    b = right
    for t in range(CHAIN - 1, -1, -1):
        before = forward[t - 1] if t else left
        forward[t] *= b
        b = b * emit[t]
        if changes is not None:
            pair = (before[:, None] * move[:, :, None] * b)[:, :, ~fresh[t]]
            changes += (pair / pair.sum(axis=(0, 1))).sum(axis=2)
        b = np.where(fresh[t], 1.0, move @ b)
        b /= b.sum(axis=0)
    forward /= forward.sum(axis=1, keepdims=True)
    return forward.transpose(2, 0, 1).reshape(-1, k)[:n]


def fit(texts: list[str], labels: list[str], seed: int = 0) -> LanguageModel:
    """Learn from whole texts with known languages.

    Training sequences are spliced from runs of words of different texts, so
    the changes of language inside them are known.  Weights follow the
    gradient of the log-likelihood, the difference between observed and
    expected counts under the forward-backward probabilities.
    """
    languages = sorted(set(labels))
    words = [[w for t in text.split() for w in _LETTERS.findall(t.lower())] for text in texts]
    keep = [i for i, w in enumerate(words) if w]
    if not keep:
        return LanguageModel(languages or [UNKNOWN], {}, np.zeros((0, max(1, len(languages)))),
                             np.zeros((max(1, len(languages)),) * 2), np.zeros(max(1, len(languages))))
    texts_with: Counter[str] = Counter()
    for i in keep:
        texts_with.update({f for w in set(words[i]) for f in word_features(w)})
    common = sorted((f for f, c in texts_with.items() if c * LEXICON_SHARE >= len(keep)),
                    key=lambda f: (-texts_with[f], f))[:FEATURES]
    features = {f: i for i, f in enumerate(common)}
    rows_of: dict[str, list[int]] = {}
    by_language = [[i for i in keep if labels[i] == name] for name in languages]
    able = [k for k, texts_ in enumerate(by_language) if texts_]

    k, rng = len(languages), np.random.default_rng(seed)
    weights, change, first = np.zeros((len(features), k)), np.zeros((k, k)), np.zeros(k)
    if k == 1:  # nothing to tell apart: every known feature speaks for the one language
        return LanguageModel(languages, features, weights + 1, change, first)
    squares = [np.full_like(w, 1e-6) for w in (weights, change, first)]
    for _ in range(STEPS):
        tokens, truth = [], []
        while len(tokens) < SEQUENCE * SEQUENCES:
            language = able[rng.integers(len(able))]
            source = words[by_language[language][rng.integers(len(by_language[language]))]]
            at, run = rng.integers(len(source)), int(rng.geometric(1 / 16))
            tokens += source[at:at + run]
            truth += [language] * len(source[at:at + run])
        n = SEQUENCE * SEQUENCES
        tokens, truth = tokens[:n], np.array(truth[:n])
        for w in set(tokens).difference(rows_of):
            rows_of[w] = [features[f] for f in word_features(w) if f in features]
        rows = [rows_of[w] for w in tokens]
        word = np.repeat(np.arange(n), [len(r) for r in rows])
        row = np.fromiter((f for r in rows for f in r), dtype=np.int64, count=len(word))
        scores = _sums(weights, rows)
        start = np.arange(n) % SEQUENCE == 0
        expected, seen = np.zeros((k, k)), np.zeros((k, k))
        chance = marginals(scores, start, change, first, expected)
        error = np.eye(k)[truth] - chance
        d_weights = np.stack([np.bincount(row, error[word, j], len(weights)) for j in range(k)], axis=1)
        inside = ~start[1:]
        np.add.at(seen, (truth[:-1][inside], truth[1:][inside]), 1)
        steps = (d_weights, seen - expected, error[start].sum(axis=0))
        for w, g, s in zip((weights, change, first), steps, squares):
            g = g / SEQUENCES - 1e-4 * w
            s += g * g
            w += 0.3 * g / np.sqrt(s)
    return LanguageModel(languages, features, weights, change, first)


def learn_languages(documents: DataFrame, text: str = "text", language: str = "lang",
                    per_language: int = TRAIN_DOCUMENTS) -> LanguageModel:
    """Learn from at most ``per_language`` different labelled texts of each language, chosen by a hash of the text.

    Hashes are compared first, and of those only the ones below which about
    as many different texts of the language lie as wanted, so neither texts
    nor hashes pile up in one task.
    """
    rows = documents.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(
        F.col(text).alias("text"), F.col(language).alias("language"), F.xxhash64(text).alias("hash"))
    # The distinct count is an estimate, within a few percent; the margin makes up for it.
    share = (1.3 * per_language + 100) / F.approx_count_distinct("hash")
    below = rows.groupBy("language").agg(((2 * F.least(share, F.lit(1.0)) - 1) * float(1 << 63)).alias("below"))
    least = Window.partitionBy("language").orderBy("hash")
    last = rows.select("language", "hash").join(F.broadcast(below), "language").where("hash <= below").distinct().withColumn(
        "place", F.row_number().over(least)).where(F.col("place") <= per_language).groupBy("language").agg(
        F.max("hash").alias("last"))
    # One row for each language.
    chosen = rows.join(F.broadcast(last), "language").where("hash <= last").groupBy("language", "hash").agg(
        F.min("text").alias("text")).orderBy("language", "hash").collect()
    return fit([r.text for r in chosen], [r.language for r in chosen])


def predict_languages(documents: DataFrame, model: LanguageModel, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``key, lang_pred, score`` for every row, from its whole text alone.

    A text that is null or has no letter is ``und`` with score 0.  Repeated
    rows are each given; other columns are ignored.
    """
    def run(rows: pa.RecordBatch, model_: LanguageModel) -> dict:
        names, score = model_.predict(rows.column("text").to_pylist())
        return {key: rows.column("key"), "lang_pred": names, "score": score}

    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = documents.schema[key].dataType.simpleString()
    return map_texts(rows, "text", run, f"{key} {kind}, lang_pred string, score double", lambda: shared.value)


def language_spans(documents: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, spans``: the passages of every whole text by language, for texts that change between languages.

    A span has ``language``, ``first_word`` and ``last_word``, counted from 0
    over the words between white space.  A word without letters belongs to
    the span before it, or to the first one.  A text without letters has none.
    """
    def run(rows: pa.RecordBatch, model_: LanguageModel) -> dict:
        return {key: rows.column("key"), "spans": pa.array(model_.spans(rows.column("text").to_pylist()), kind)}

    kind = pa.list_(pa.struct([("language", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64())]))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return map_texts(rows, "text", run, f"{key} {documents.schema[key].dataType.simpleString()}, "
                     "spans array<struct<language: string, first_word: bigint, last_word: bigint>>",
                     lambda: shared.value)


def keep_known_language(documents: DataFrame, model: LanguageModel, text: str = "text",
                        min_score: float = 0.35) -> DataFrame:
    """Rows whose text's words fit learned languages, one or several, by ``min_score`` or more; all columns stay.

    With nothing learned, only texts without letters go.
    """
    schema: StructType = documents.schema
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        release_parts()
        for batch in batches:
            for rows in text_slices(batch, text):
                yield rows.filter(pa.array(shared.value.fits(rows.column(text).to_pylist()) >= min_score))

    return documents.mapInArrow(run, schema)
