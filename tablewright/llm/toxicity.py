"""Toxicity: logistic regression over hashed word n-grams and skip-grams, trained by FTRL-proximal.

Every coordinate has its own learning rate, and an L1 penalty keeps rare and uninformative features
at exactly zero, so the weights that tasks receive stay compact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.sampling import training_sample
from tablewright.sources import read_table

BUCKET_BITS = 20
SAMPLE_ROWS = 20_000
PASSES = 5
ALPHA, BETA, L1, L2 = 1.0, 1.0, 10.0, 0.1
POSITIVE_WEIGHT = 4.0

_PUNCTUATION = str.maketrans({c: " " for c in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”„…¿¡"})
_NEXT, _SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_SHIFT = np.uint64(64 - BUCKET_BITS)


def features(text: str | None) -> np.ndarray:
    """Distinct buckets of the words, the word pairs and the pairs with one word skipped.

    Case and punctuation do not count.  Bucket 0 is the bias, which every text has.
    """
    words = (text or "").translate(_PUNCTUATION).lower().split()
    h = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), np.uint64, len(words))
    pairs = (h[:-1] * _NEXT + h[1:]) * _NEXT
    skips = (h[:-2] * _SKIP + h[2:]) * _SKIP
    buckets = np.concatenate([h, pairs, skips]) >> _SHIFT
    return np.unique(np.append(buckets, np.uint64(0))).astype(np.int64)


def train_ftrl(rows: list[np.ndarray], labels: np.ndarray, passes: int = PASSES) -> tuple[np.ndarray, np.ndarray]:
    """The buckets with a weight, and their weights, after ``passes`` over the rows in order."""
    size = 1 << BUCKET_BITS
    z, n = np.zeros(size), np.zeros(size)
    penalty = np.full(size, L1)
    penalty[0] = 0.0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        short = np.abs(z[at]) <= penalty[at]
        w = -(z[at] - np.sign(z[at]) * penalty[at]) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)
        return np.where(short, 0.0, w)

    for _ in range(passes):
        for at, label in zip(rows, labels):
            w = weights(at)
            gradient = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            gradient *= POSITIVE_WEIGHT if label else 1.0
            squared = n[at] + gradient * gradient
            z[at] += gradient - (np.sqrt(squared) - np.sqrt(n[at])) / ALPHA * w
            n[at] = squared
    w = weights(slice(None))
    kept = np.flatnonzero(w)
    return kept, w[kept]


def fit_toxicity(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Train on ``doc_id``, ``text`` and ``label`` (0 or 1).

    About ``sample_rows`` rows take part, chosen by the hash of their id, so the driver holds a bounded
    set of bucket numbers.  Rows without a label are left out.  Without rows there are no weights, and
    every text scores 0.5.
    """

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = [features(t).astype(np.int32).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"place": batch["place"], "label": batch["label"], "buckets": packed})

    sample = training_sample(labelled, sample_rows)
    rows = sample.mapInPandas(hashed, "place long, label int, buckets binary").toPandas()
    rows = rows.sort_values(["place", "label"], kind="stable")
    return train_ftrl([np.frombuffer(b, np.int32) for b in rows["buckets"]], rows["label"].to_numpy(float))


def score_toxicity(documents: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 for the whole text of every row of ``documents``.

    NULL and empty texts get the score of a text without words.  Repeated rows get a row each; other
    columns play no part.  An empty table gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets, weights = shared.value
        dense = np.zeros(1 << BUCKET_BITS)
        dense[buckets] = weights
        for batch in batches:
            total = np.array([dense[features(t)].sum() for t in batch["text"]])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1.0 / (1.0 + np.exp(-np.clip(total, -35, 35)))})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        scores, "doc_id long, score double"
    )


def toxicity_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document; one document in five is held out from training."""
    documents = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, source_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    labelled = documents.select("doc_id", "text").where(~held_out).join(labels, "doc_id")
    return score_toxicity(documents, fit_toxicity(labelled)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
