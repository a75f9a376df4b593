"""Quality grades for texts by ordinal regression on rated documents.

A cumulative-link model: one set of weights over hashed text features gives
each text a score, and ordered thresholds on that score separate the grades.
The model yields the expected grade of a text and the probability that it
reaches the grade wanted, on which texts are selected.
"""

from __future__ import annotations

import operator
import zlib
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firegrid.llm.worker import WordCache, remembered, with_python_columns
from firegrid.sources.tables import read_table

BITS = 18
EDGES = ".,;:!?\"'()[]{}*#$%&|<>=+-_/\\~^`@"


def word_features(word: str) -> list[int]:
    """Hashed features of one word: itself, its beginning, and the marks around it."""
    core = word.strip(EDGES)
    names = [f"w{core}", f"b{core[:4]}"] if core else []
    marks = word.replace(core, "") if core else word
    if len(marks) > 1 or not core:
        names.append(f"m{marks[-3:]}")
    if len(core) > 1 and core.isupper():
        names.append("upper")
    return [zlib.crc32(n.encode()) >> (32 - BITS) for n in (x.lower() for x in names)]


def repeat_feature(words: list[str]) -> int:
    """Hashed share of words that only repeat the word before them, in tenths, rounded up."""
    same = sum(map(operator.eq, words, words[1:]))
    return zlib.crc32(b"repeats %d" % -(-10 * same // max(1, len(words)))) >> (32 - BITS)


def text_features(words: list[str], known: dict) -> list[int]:
    """Features of a text: those of each distinct word, which ``known`` holds, and its share of repeats."""
    return [repeat_feature(words), *chain.from_iterable([known[w] for w in set(words)])]


@dataclass
class GradeModel:
    """Weights of the hashed features, ordered thresholds between grades, and the cut for selection."""

    weights: np.ndarray
    thresholds: np.ndarray
    cut: float = 0.5

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Probability of a grade above each threshold: (texts, thresholds)."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - np.asarray(scores)[:, None], -50, 50)))


def telling_features(features: list[np.ndarray], grades: np.ndarray, least: float = 20.0) -> np.ndarray:
    """Which features speak against a text: a chi-square of ``least`` or more, and a mean grade below the average.

    Without this choice the many words that tell nothing add up in long texts.
    """
    counts = np.array([
        np.bincount(np.concatenate([np.unique(x) for x, y in zip(features, grades) if y == k]), minlength=1 << BITS)
        for k in np.unique(grades)
    ])
    levels, sizes = np.unique(grades, return_counts=True)
    texts = counts.sum(axis=0)
    expected = np.maximum(sizes[:, None] * texts / len(grades), 1e-9)
    distance = ((counts - expected) ** 2 / expected).sum(axis=0)
    return (distance >= least) & (texts >= 3) & (levels @ counts < grades.mean() * texts)


def fit_grades(features: list[np.ndarray], grades: np.ndarray, steps: int = 2500, penalty: float = 1e-4) -> GradeModel:
    """Fit the cumulative-link model by adaptive gradient steps on its likelihood.

    ``features`` holds the feature numbers of each text, ``grades`` whole
    numbers from 0.  Thresholds stay ordered because their distances are fitted
    as exponentials.  The cut is the probability of the highest grade that
    separates it best from the others.  With one grade only, nothing speaks
    against any text.
    """
    levels = int(grades.max()) + 1 if len(grades) else 1
    if len(np.unique(grades)) < 2:
        return GradeModel(np.zeros(1 << BITS), np.full(max(1, levels - 1), -50.0))
    telling = telling_features(features, grades)
    features = [x[telling[x]] for x in features]
    random, weights = np.random.default_rng(5), np.zeros(1 << BITS)
    start = np.log(np.arange(1, levels) / np.arange(levels - 1, 0, -1))
    shape = np.concatenate([start[:1], np.log(np.maximum(np.diff(start), 0.1))])
    # Rare grades weigh as much in all as common ones.
    weight = (len(grades) / np.maximum(1, np.bincount(grades, minlength=levels)) / levels)[grades]
    seen, seen_shape = np.full(1 << BITS, 1e-2), np.full(levels - 1, 1e-2)

    def thresholds():
        return np.cumsum(np.concatenate([shape[:1], np.exp(shape[1:])]))

    for _ in range(-(-steps * 64 // len(features))):
        order = random.permutation(len(features))
        for at in range(0, len(order), 64):
            rows = order[at : at + 64]
            flat = np.concatenate([features[i] for i in rows])
            sizes = np.array([len(features[i]) for i in rows])
            owner = np.repeat(np.arange(len(rows)), sizes)
            scores = np.bincount(owner, weights[flat], len(rows))
            # P(grade <= k) at both sides of the true grade; the score's gradient is known in closed form.
            below = 1 / (1 + np.exp(np.clip(scores[:, None] - thresholds(), -50, 50)))
            below = np.concatenate([np.zeros((len(rows), 1)), below, np.ones((len(rows), 1))], axis=1)
            y, each = grades[rows], np.arange(len(rows))
            low, high = below[each, y], below[each, y + 1]
            pull = weight[rows] * (1 - low - high)
            used, place = np.unique(flat, return_inverse=True)
            step = np.bincount(place, pull[owner], len(used)) / len(rows) + penalty * weights[used]
            seen[used] += step**2
            weights[used] -= 0.1 * step / np.sqrt(seen[used])
            slope, width = below * (1 - below), np.maximum(high - low, 1e-9) / weight[rows]
            by_threshold = np.zeros((len(rows), levels + 1))
            by_threshold[each, y + 1] -= slope[each, y + 1] / width
            by_threshold[each, y] += slope[each, y] / width
            tail = np.cumsum(by_threshold[:, 1:-1].mean(axis=0)[::-1])[::-1]
            move = tail * np.concatenate([[1.0], np.exp(shape[1:])])
            seen_shape += move**2
            shape = shape - 0.1 * move / np.sqrt(seen_shape)
    model = GradeModel(weights, thresholds())
    best = model.above(np.array([weights[x].sum() for x in features]))[:, -1]
    good, order = grades == levels - 1, np.argsort(best, kind="stable")
    lost, caught = np.cumsum(good[order]) / good.sum(), np.cumsum(~good[order]) / (~good).sum()
    gain = np.where(np.append(np.diff(best[order]) > 0, False), caught - lost, -1)
    at = int(gain.argmax())
    if gain[at] > 0:
        model.cut = float(best[order[at]] + best[order[at + 1]]) / 2
    return model


def fit_on_rated(
    texts: DataFrame, ratings: DataFrame, key: str = "doc_id", text: str = "text", grade: str = "grade", sample: int = 20_000
) -> GradeModel:
    """Fit on at most ``sample`` rated texts, those whose keys have the smallest hashes.

    Ratings without a key or a grade, and those of unknown texts, are passed over.
    """
    rated = ratings.select(F.col(key).alias("key"), F.col(grade).cast("int").alias("grade")).dropna()
    chosen = rated.orderBy(F.xxhash64("key"), "key", "grade").limit(sample)
    joined = texts.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")

    def start():
        cache = remembered("features", lambda: WordCache(lambda words: [word_features(w) for w in words]))

        def compute(values):
            words = [(t or "").split() for t in values]
            cache.learn(words)
            return [[np.array(text_features(w, cache), "<i4").tobytes() for w in words]]

        return compute

    found = with_python_columns(joined, ["text"], [("features", "binary", pa.binary())], start).select("grade", "features").collect()
    return fit_grades([np.frombuffer(r.features, "<i4") for r in found], np.array([r.grade for r in found], int))


def grade_texts(texts: DataFrame, model: GradeModel, text: str = "text") -> DataFrame:
    """Add ``expected_grade``, ``p_best`` (probability of the highest grade) and ``selected`` to every row.

    A null or empty text has nothing against it and is selected.
    """

    def start():
        # Scores of words depend on the model, so they are kept for this task only.
        cache = WordCache(lambda words: [float(model.weights[word_features(w)].sum()) for w in words])

        def compute(values):
            words = [(t or "").split() for t in values]
            cache.learn(words)
            scores = [sum(map(cache.__getitem__, set(w))) + model.weights[repeat_feature(w)] for w in words]
            above = model.above(np.array(scores))
            return [above.sum(axis=1), above[:, -1], above[:, -1] >= model.cut]

        return compute

    added = [("expected_grade", "double", pa.float64()), ("p_best", "double", pa.float64()), ("selected", "boolean", pa.bool_())]
    return with_python_columns(texts, [text], added, start)


def graded(labels: DataFrame) -> DataFrame:
    """Grades from 0 to 2: a point for good quality and one for not being toxic."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document, and whether it is selected for training."""
    documents = read_table(spark, root, "documents", ["doc_id", "text"])
    model = fit_on_rated(documents, graded(read_table(spark, root, "labels")))
    return grade_texts(documents, model).drop("text")
