"""A text classifier for labelled documents: which words and features speak for which class.

A document's features are its different words and its quality measurements in steps. A feature counts
for a class if it is clearly and several times more frequent there than elsewhere. Those features are
weighed by logistic regression, so that features that come together don't count twice. Learning is one
grouped count over a bounded sample of labelled rows, then a fit on the few features left; the model is a
table of fixed size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.rules import measure
from riskframe.llm.texts import WORDS, lists, map_texts, tokens
from riskframe.sources.workspace import stored

#: Most labelled documents that a model is learned from.
SAMPLE_DOCUMENTS = 20_000
#: Words are hashed to 2 ** this many features.
FEATURE_BITS = 18
#: Standard errors by which a feature's frequency must differ to count, and least log of the ratio.
#: Features that only follow a text's language or length stay below the latter.
CLEAR, TELLING = 5.0, 1.5
FIT_STEPS = 300
#: The classes of labelled documents.
GOOD, POOR, TOXIC = "good", "poor", "toxic"
_STEPS = 16


def _measured(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Features from measurements: the shares of symbols, repeats and capitals in steps, after the words' features."""
    n, chars, symbols, dup, lines, repeated, upper, alpha = (x.astype(float) for x in measure(data, offsets))
    shares = [symbols / np.maximum(n, 1), dup / np.maximum(lines, 1), repeated / np.maximum(n, 1), upper / np.maximum(alpha, 1)]
    shares += [1 - alpha / np.maximum(chars, 1)]
    step = [np.minimum(np.ceil(x * (_STEPS - 1)), _STEPS - 1).astype(np.int64) + k * _STEPS for k, x in enumerate(shares)]
    return (1 << FEATURE_BITS) + np.stack(step, axis=1)


N_FEATURES = (1 << FEATURE_BITS) + 5 * _STEPS


def _features(data: np.ndarray, offsets: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The different features of each text, and which text has them; only those that count, if given."""
    words, _, _, bounds = tokens(data, offsets, WORDS)
    feature = (words >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    if counts is not None:
        owner, feature = owner[counts[feature]], feature[counts[feature]]
    measured = _measured(data, offsets)
    owner = np.concatenate([owner, np.repeat(np.arange(len(offsets) - 1), measured.shape[1])])
    both = np.unique(owner * N_FEATURES + np.concatenate([feature, measured.ravel()]))
    return both // N_FEATURES, both % N_FEATURES


def telling_features(found: DataFrame, documents: dict[str, int]) -> list[int]:
    """The features that speak for a class, of rows with ``class`` and ``features``; counted and judged by Spark."""
    if not documents:
        return []
    each = found.select("class", F.explode("features").alias("feature"))
    having = each.groupBy("feature").agg(*(F.count_if(F.col("class") == c).alias(c) for c in documents))
    everyone = F.lit(0)
    for name in documents:
        everyone = everyone + F.col(name)
    telling = F.lit(False)
    for name, own in documents.items():
        others = max(sum(documents.values()) - own, 1)
        inside, outside, rate = F.col(name), everyone - F.col(name), everyone / (own + others)
        error = F.sqrt(rate * (1 - rate) * (1 / own + 1 / others))
        ratio = F.log((inside + 0.5) / (own + 1)) - F.log((outside + 0.5) / (others + 1))
        telling |= (inside / own - outside / others > CLEAR * error) & (ratio > TELLING)
    return sorted(r["feature"] for r in having.where(telling).select("feature").collect())


def fit_weights(classes: np.ndarray, owner: np.ndarray, feature: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """Weights of softmax regression, a row per class; the last column is the intercept.

    ``classes`` has the class of each document, ``owner`` and ``feature`` say which has which. Fitted by
    Adam steps on the mean log-loss, with a slight pull to 0.
    """
    n, (k, width) = len(classes), shape
    weights = np.zeros((k, width + 1))
    owner, feature = np.concatenate([owner, np.arange(n)]), np.concatenate([feature, np.full(n, width)])
    truth = np.eye(k)[classes].T
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, FIT_STEPS + 1 if n else 1):
        score = np.stack([np.bincount(owner, w[feature], n) for w in weights])
        p = np.exp(score - score.max(axis=0))
        error = (p / p.sum(axis=0) - truth) / n
        slope = np.stack([np.bincount(feature, e[owner], width + 1) for e in error]) + 1e-6 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return weights


class ClassModel:
    """Evidence of each feature for each class."""

    def __init__(self, classes: list[str], counts: np.ndarray, weights: np.ndarray):
        """``counts`` marks the features that count, ``weights`` are theirs and the intercept."""
        self.classes, self.counts, self.prior = classes, counts, weights[:, -1]
        self.weights = np.zeros((len(classes), N_FEATURES), dtype=np.float32)
        self.weights[:, counts] = weights[:, :-1]

    def posteriors(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of each class, a row per text."""
        owner, feature = _features(data, offsets, self.counts)
        n = len(offsets) - 1
        score = np.stack([np.bincount(owner, w[feature], n) + p for w, p in zip(self.weights, self.prior, strict=True)], axis=1)
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)


def labelled_class(quality: str = "quality", toxic: str = "toxic"):
    """A label row's class; null if it doesn't say."""
    return F.when(F.col(toxic) == 1, TOXIC).when(F.col(quality) == 0, POOR).when(F.col(quality) == 1, GOOD)


def learn_classes(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> ClassModel:
    """Learn from at most ``SAMPLE_DOCUMENTS`` labelled documents, drawn by a hash of their id.

    ``labels`` has the key and ``class``. Rows with a null in either are left out. Without labels, every
    text has the same probability for each class.
    """
    drawn = labels.select(F.col(key).alias("id"), "class").dropna().orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCUMENTS)
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(drawn), "id")

    def kernel():
        def features(data, offsets):
            owner, feature = _features(data, offsets)
            return [lists(feature.astype(np.int32), np.searchsorted(owner, np.arange(len(offsets))))]

        return features

    found = stored(map_texts(rows, "text", "features array<int>", kernel, ["class"]), "labelled-features")
    documents = {r["class"]: r["count"] for r in found.groupBy("class").count().collect()}
    classes = sorted({GOOD, POOR, TOXIC} | set(documents))
    chosen = np.array(telling_features(found, documents), dtype=np.int64)
    counts = np.zeros(N_FEATURES, dtype=bool)
    counts[chosen] = True

    telling = F.array(*map(F.lit, chosen.tolist())).cast("array<int>")
    rows = found.select("class", F.array_intersect("features", telling).alias("features")).toArrow()
    features = rows["features"].combine_chunks()
    truth = np.array([classes.index(c) for c in rows["class"].to_pylist()], dtype=np.int64)
    owner = np.repeat(np.arange(len(rows)), features.value_lengths().to_numpy())
    place = np.searchsorted(chosen, features.flatten().to_numpy())
    weights = fit_weights(truth, owner, place, (len(classes), len(chosen)))
    return ClassModel(classes, counts, weights)


def class_posteriors(docs: DataFrame, model: ClassModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``n_words`` and ``posteriors``, the probability of each of the model's classes.

    A null or empty text has no words and the posteriors of its measurements alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def kernel():
        def score(data, offsets):
            found = shared.value.posteriors(data, offsets)
            n, k = found.shape
            return [np.diff(tokens(data, offsets, WORDS)[3]), lists(found.ravel(), np.arange(n + 1) * k)]

        return score

    return map_texts(docs, text, "n_words bigint, posteriors array<double>", kernel, keep)
