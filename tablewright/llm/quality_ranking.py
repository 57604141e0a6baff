"""Quality classifier by pairwise ranking.

A Bradley-Terry model learns document scores from preference pairs, with the logistic loss on the
difference of their features.  Every good labelled document is paired with every bad one: documents with
nearly the same score meet the other side together, so a step costs one pass over the documents.  The score
quantile at the share of bad documents then becomes the threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.storage import stored
from tablewright.sources import read_table

STEPS = 30
PENALTY = 1e-3
THRESHOLD = 0.3

# Scores around the middle of both kinds are told apart by this much when pairs are formed.
_GROUPS, _WIDTH = 128, 0.25

_MARKS = "#*$%&|<>"
_ENDS = ".,;:!?"


def features(text: str | None) -> list[float]:
    """Shares and rates that describe how a whole text is written, not what it says."""
    text = text or ""
    words = text.split()
    n, chars = max(len(words), 1), max(len(text), 1)
    letters = sum(map(len, words)) or 1
    lines = [x for x in text.split("\n") if x.strip()]
    triples = list(zip(words, words[1:], words[2:]))
    upper = sum(w.isupper() and len(w) > 1 for w in words)
    return [
        sum(map(text.count, _MARKS)) / n,
        sum(map(text.count, _ENDS)) / n,
        text.count("!") / n,
        upper / n,
        1 - len(set(lines)) / max(len(lines), 1),
        1 - len(set(triples)) / max(len(triples), 1),
        len(set(words)) / n,
        np.log1p(len(words)),
        np.log(letters / n),
        sum(w.isdigit() for w in words) / n,
        sum(map(str.isalpha, words)) / n,
        len(lines) / n,
        letters / chars,
    ]


@dataclass(frozen=True)
class QualityModel:
    """Feature scaling, weights, and the score that maps to ``THRESHOLD``."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.mean) / self.spread, -8, 8)

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.scaled(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1, rising with the rank score; the cut scores exactly the threshold."""
        odds = np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(self.raw(rows) - self.cut + odds, -35, 35)))


def _total(blocks: DataFrame, shape: tuple[int, ...], measure: Callable[..., np.ndarray]) -> np.ndarray:
    """The sum of ``measure(good, bad)``, an array of ``shape``, over the feature matrices of all blocks.

    Tasks add up what they hold, and a few further tasks add up their sums, so the driver gets few.
    """
    width = len(features(""))

    def summed(value: Callable[..., np.ndarray]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(shape)
            for batch in batches:
                for row in batch.itertuples(index=False):
                    total += value(*map(np.frombuffer, row))
            yield pd.DataFrame({"total": [total.tobytes()]})

        return run

    parts = blocks.mapInPandas(summed(lambda *sides: measure(*[s.reshape(-1, width) for s in sides])), "total binary")
    few = parts.repartition(4).mapInPandas(summed(lambda total: total.reshape(shape)), "total binary").collect()
    return sum((np.frombuffer(row.total).reshape(shape) for row in few), np.zeros(shape))


def _grouped(rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Per group of like scores, the sum of z z' over its rows, where z is a row with a leading 1."""
    group = np.clip(scores / _WIDTH + _GROUPS / 2, 0, _GROUPS - 1).astype(int)
    z = np.column_stack([np.ones(len(rows)), rows])
    sums = np.zeros((_GROUPS, z.shape[1], z.shape[1]))
    for g in np.unique(group):
        sums[g] = z[group == g].T @ z[group == g]
    return sums


def _pair_loss(good: np.ndarray, bad: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean loss of all (good, bad) pairs with its gradient and curvature, from the sums of both kinds."""
    good, bad = (side[side[:, 0, 0] > 0] for side in (good, bad))
    n, m = good[:, 0, 0], bad[:, 0, 0]
    ahead = np.subtract.outer(good[:, 0, 1:] @ weights / n, bad[:, 0, 1:] @ weights / m)
    lost = np.exp(-np.logaddexp(0, ahead))
    pairs = n.sum() * m.sum()
    bend = lost * (1 - lost)
    loss = n @ np.logaddexp(0, -ahead) @ m / pairs + PENALTY / 2 * weights @ weights
    slope = ((n @ lost) @ bad[:, 0, 1:] - (lost @ m) @ good[:, 0, 1:]) / pairs + PENALTY * weights
    across = good[:, 0, 1:].T @ bend @ bad[:, 0, 1:]
    own = np.tensordot(bend @ m, good[:, 1:, 1:], 1) + np.tensordot(n @ bend, bad[:, 1:, 1:], 1)
    return loss, slope, (own - across - across.T) / pairs + PENALTY * np.eye(len(weights))


def _scores_at(blocks: DataFrame, model: QualityModel, ranks: list[int]) -> np.ndarray:
    """The raw scores at ``ranks`` (from 0) among all rows in ascending order, found by counting."""
    reach = 8 * np.abs(model.weights).sum() + 1
    low, high = np.full(len(ranks), -reach), np.full(len(ranks), reach)
    for _ in range(4):
        edges = np.linspace(low, high, 257)
        below = _total(blocks, edges.shape, lambda *x: np.searchsorted(np.sort(model.raw(np.concatenate(x))), edges))
        at = (below <= np.array(ranks)).sum(axis=0)
        low, high = (np.take_along_axis(edges, at[None] - back, 0)[0] for back in (1, 0))
    return (low + high) / 2


def train_ranking(blocks: DataFrame) -> QualityModel:
    """Fit the weights on all (good, bad) pairs by Newton's method, then place the threshold.

    ``blocks`` holds the features of good and bad documents as matrices, many documents to a row.
    Without both kinds nothing can be preferred: all weights are 0 and all texts pass.
    """
    width = len(features(""))

    def moments(*sides: np.ndarray) -> np.ndarray:
        return np.array([[np.full(width, len(x)), x.sum(axis=0), (x * x).sum(axis=0)] for x in sides])

    sums = _total(blocks, (2, 3, width), moments)
    good, bad = (int(n) for n in sums[:, 0, 0])
    if not good or not bad:
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), -1.0)
    _, mean, square = sums.sum(axis=0) / (good + bad)
    # Rounding hides the order in which tasks add up, so reruns agree.
    mean, spread = np.round([mean, np.sqrt(np.maximum(square - mean * mean, 0)) + 1e-6], 9)
    weights, step, least = np.zeros(width), np.zeros(width), np.inf
    scale = QualityModel(mean, spread, weights, 0.0)
    middle = scale.scaled((sums[:, 1] / sums[:, 0]).mean(axis=0))
    for _ in range(STEPS):
        tried = weights + step

        def grouped(*sides: np.ndarray) -> np.ndarray:
            return np.array([_grouped(x, (x - middle) @ tried) for x in map(scale.scaled, sides)])

        loss, slope, curvature = _pair_loss(*_total(blocks, (2, _GROUPS, width + 1, width + 1), grouped), tried)
        if loss > least:
            step = step / 2
        else:
            weights, least, step = tried, loss, np.linalg.solve(curvature, -slope)
        if np.abs(step).max() < 1e-3:
            break
    model = QualityModel(mean, spread, np.round(weights, 9), 0.0)
    return replace(model, cut=float(np.round(_scores_at(blocks, model, [bad - 1, bad]).mean(), 9)))


def measured(text: Column) -> Column:
    """The ``features`` of whole texts, each as one row of a matrix; NULL counts as an empty text."""

    @F.pandas_udf("binary")
    def row(texts: pd.Series) -> pd.Series:
        return pd.Series([np.array(features(t), float).tobytes() for t in texts], dtype=object)

    return row(text)


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Train on the ``text`` and ``label`` (1 good, 0 bad) of every row that has a label.

    Rows may bring their ``measured`` text instead, as those of ``training_rows`` do.  The features stay in
    the shared checkpoint folder; the driver sees only sums over them.
    """

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sides = {"good": batch["measured"][batch["label"] == 1], "bad": batch["measured"][batch["label"] == 0]}
            yield pd.DataFrame({side: [b"".join(rows)] for side, rows in sides.items()})

    known = labelled.where("label in (0, 1)")
    rows = known if "measured" in known.columns else known.withColumn("measured", measured(F.col("text")))
    rows = rows.select("measured", F.col("label").cast("int").alias("label"))
    # Stored in between, so that no task needs a Python worker for measuring and another for the blocks.
    return train_ranking(stored(stored(rows).mapInPandas(blocks, "good binary, bad binary")))


def quality_score(text: Column, model: QualityModel) -> Column:
    """The score of whole texts under ``model``, 0 to 1; NULL counts as an empty text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([features(t) for t in texts], float).reshape(len(texts), -1)))

    return score(text)


def keep_good(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``documents`` whose text reaches the threshold, with their columns unchanged."""
    return documents.where(quality_score(F.col("text"), model) >= THRESHOLD)


def training_rows(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents, ``measured``, without the one in five that is held out for measuring.

    Texts are measured before they meet their labels, so that no text is shuffled.
    """
    named = labels.select("doc_id", F.col("quality").alias("label"))
    known = documents.where(~held_out(F.col("doc_id")))
    return known.select("doc_id", measured(F.col("text")).alias("measured")).join(named, "doc_id")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def quality_ranking_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document; one row per row of the table."""
    documents = read_table(spark, source_dir, "documents")
    model = fit_quality(training_rows(documents, read_table(spark, source_dir, "labels")))
    return documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
