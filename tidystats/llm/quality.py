"""A quality classifier that stays readable: a generalised additive model with pairs.

Texts are described by a few counts and shares. Each feature, and each chosen pair
of features, has a lookup table of scores over bins. The tables are learned by
boosting shallow trees in turn, one feature at a time, so that no feature takes
what another explains as well. A score is the sum of one table entry for each
feature and pair.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidystats.llm.texts import id_and_text, map_slices

_DIGIT, _UPPER, _MARK = re.compile(r"\d+"), re.compile(r"[A-Z]+"), re.compile(r"[^\w\s.,;:'\"()-]+")

FEATURES = ("words", "word_length", "distinct_words", "repeated_neighbours", "commonest_word", "digits", "capitals",
            "marks", "marked_words", "lines", "distinct_lines", "line_words", "sentence_ends", "long_words")


def features(text: str) -> list[float]:
    """The values of ``FEATURES`` for a text; all 0 without words."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, size, lines = len(words), len(text), text.split("\n")
    same = sum(map(str.__eq__, words, words[1:]))
    counts = Counter(words)
    marks = _MARK.findall(text)
    return [float(n), size / n, len(counts) / n, same / n, max(counts.values()) / n,
            sum(map(len, _DIGIT.findall(text))) / size, sum(map(len, _UPPER.findall(text))) / size,
            sum(map(len, marks)) / size, len(marks) / n, float(len(lines)), len(set(lines)) / len(lines),
            n / len(lines), text.count(".") / n, sum(len(word) > 12 for word in counts) / len(counts)]


class AdditiveModel(NamedTuple):
    """Score tables over bins. ``edges[f]`` parts feature ``f`` into bins."""

    edges: list[np.ndarray]
    base: float
    single: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edge, values[:, f], side="right") for f, edge in enumerate(self.edges)], axis=1)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of feature values."""
        held = self.bins(values)
        total = self.base + sum(table[held[:, f]] for f, table in enumerate(self.single))
        for a, b, table in self.pairs:
            total = total + table[held[:, a], held[:, b]]
        return 1 / (1 + np.exp(-total))


def _shallow_tree(slope: np.ndarray, curve: np.ndarray, depth: int, ridge: float = 1.0) -> np.ndarray:
    """Step values for each bin from the tree that best fits the gradient sums, split ``depth`` times at most."""
    whole = np.full(len(slope), slope.sum() / (curve.sum() + ridge))
    if depth == 0 or len(slope) < 2:
        return whole
    left_s, left_c = np.cumsum(slope)[:-1], np.cumsum(curve)[:-1]
    gain = left_s ** 2 / (left_c + ridge) + (slope.sum() - left_s) ** 2 / (curve.sum() - left_c + ridge)
    cut = int(np.argmax(gain)) + 1
    return np.concatenate([_shallow_tree(slope[:cut], curve[:cut], depth - 1, ridge),
                           _shallow_tree(slope[cut:], curve[cut:], depth - 1, ridge)])


def fit(values: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 150, rate: float = 0.1,
        n_pairs: int = 5, depth: int = 2) -> AdditiveModel:
    """Learn the tables from feature values and labels 0 or 1.

    First the features are boosted in turn, then the pairs whose joint bins
    explain most of what is left. Without any labels the score is 0.5.
    """
    n_features = values.shape[1]
    if not len(values):
        return AdditiveModel([np.empty(0)] * n_features, 0.0, [np.zeros(1)] * n_features, [])
    edges = [np.unique(np.quantile(values[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(n_features)]
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges], [])
    held, total = model.bins(values), np.full(len(values), model.base)

    def gradient() -> tuple[np.ndarray, np.ndarray]:
        expected = 1 / (1 + np.exp(-total))
        return labels - expected, expected * (1 - expected)

    for _ in range(rounds):
        for f, table in enumerate(model.single):
            slope, curve = (np.bincount(held[:, f], part, len(table)) for part in gradient())
            step = rate * _shallow_tree(slope, curve, depth)
            table += step
            total += step[held[:, f]]

    def joint(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        """Gradient sums over the bins of two features, by the first and then the second."""
        width = len(model.single[b])
        cells = held[:, a] * width + held[:, b]
        slope, curve = (np.bincount(cells, part, len(model.single[a]) * width) for part in gradient())
        return slope.reshape(-1, width), curve.reshape(-1, width)

    def gain(pair: tuple[int, int]) -> float:
        slope, curve = joint(*pair)
        return float((slope ** 2 / (curve + 10)).sum())

    best = sorted(combinations(range(n_features), 2), key=gain, reverse=True)[:n_pairs]
    model.pairs.extend((a, b, np.zeros((len(model.single[a]), len(model.single[b])))) for a, b in best)
    for _ in range(rounds // 3):
        for a, b, table in model.pairs:
            slope, curve = joint(a, b)
            # One split of the first feature, then a tree over the second on either side.
            first = _shallow_tree(slope.sum(axis=1), curve.sum(axis=1), 1)
            step = np.empty_like(table)
            for side in np.unique(first):
                step[first == side] = rate * _shallow_tree(slope[first == side].sum(axis=0),
                                                           curve[first == side].sum(axis=0), 1)
            table += step
            total += step[held[:, a], held[:, b]]
    return model


def text_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, features`` of every text, in the order of ``FEATURES``. NULL counts as empty."""
    def step(rows: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [rows["id"], pa.array([features(text) for text in rows["text"].to_pylist()], pa.list_(pa.float64()))],
            ["doc_id", "features"])

    return map_slices(id_and_text(docs, id_col, text_col), step, "doc_id long, features array<double>")


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", sample_rows: int = 50_000) -> DataFrame:
    """Quality of every text: ``doc_id, score``, 0 to 1, higher if label 1 is likelier.

    ``labels`` holds ids and labels 0 or 1 to learn from; rows with NULL in
    either are ignored. The model is fitted on about ``sample_rows`` of them,
    chosen by a hash of the id, and scores every row of ``docs``, texts that are
    NULL or empty too. Repeated rows each give a row. Other columns are ignored.
    """
    described = text_features(docs, id_col, text_col).checkpoint()
    known = (labels.select(labels[id_col].cast("long").alias("doc_id"), labels[label_col].cast("int").alias("label"))
             .where("doc_id is not null and label in (0, 1)").distinct())
    share = min(1.0, sample_rows / max(1, known.count()))
    some = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(share * 1_000_000))
    rows = described.join(some, "doc_id").select("features", "label").toArrow()
    values = np.array(rows["features"].to_pylist(), float).reshape(-1, len(FEATURES))
    model = fit(values, rows["label"].to_numpy().astype(float))

    def score(batches):
        for batch in batches:
            held = np.array(batch["features"].to_pylist(), float).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(held))], ["doc_id", "score"])

    return described.mapInArrow(score, "doc_id long, score double")
