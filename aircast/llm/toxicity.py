"""Toxicity classifier: a linear model on character n-grams scaled by naive Bayes log-count ratios.

An n-gram's log ratio says how much likelier it occurs in a toxic text than in another. The
features of the linear model are those ratios, 0 where the n-gram is absent, so the model
starts from naive Bayes and learns how far to trust each n-gram.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircast.llm.labels import labelled_sample
from aircast.llm.ngrams import hashed_ngrams

NGRAM, HASH_BITS = 5, 20
#: Bounds of the fit: labelled rows, and n-grams whose ratio is surest.
MAX_LABELLED, MAX_FEATURES = 12_000, 6_000
SUREST = 1.5
STEPS, STEP_SIZE, PENALTY = 200, 0.1, 1e-4


@dataclass
class ToxicityModel:
    """Weight of each chosen n-gram bucket; ``buckets`` is sorted."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Chance from 0 to 1 that each text is toxic; null and empty texts get the bias alone."""
        table = np.zeros(1 << HASH_BITS, dtype=np.float32)
        table[self.buckets] = self.weights
        sums = [table[present(text, table != 0)].sum(dtype=np.float64) if text else 0.0 for text in texts]
        return 1 / (1 + np.exp(-np.clip(np.array(sums, dtype=np.float64) + self.bias, -500, 500)))


def present(text: str, wanted: np.ndarray | None = None) -> np.ndarray:
    """Distinct n-gram buckets of a text, or those of them that are wanted."""
    found = [np.unique(h if wanted is None else h[wanted[h]]) for h in hashed_ngrams(text, NGRAM, HASH_BITS)]
    return np.unique(np.concatenate(found)) if found else np.zeros(0, dtype="<u4")


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of either label that hold each bucket; the rows of bucket -1 count documents."""
    counts = np.zeros((2, (1 << HASH_BITS) + 1), dtype=np.int64)
    for batch in batches:
        for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
            counts[int(label > 0), present(text.as_py() or "")] += 1
            counts[int(label > 0), -1] += 1
    used = np.flatnonzero(counts.any(axis=0))
    buckets = np.where(used == 1 << HASH_BITS, -1, used)
    yield pa.record_batch([pa.array(buckets, pa.int64()), pa.array(counts[1, used]), pa.array(counts[0, used])],
                          names=["bucket", "toxic", "clean"])


def _features(batches: Iterator[pa.RecordBatch], buckets: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Positions in ``buckets`` of what each text holds."""
    wanted = np.zeros(1 << HASH_BITS, dtype=bool)
    wanted[buckets] = True
    for batch in batches:
        held = [np.searchsorted(buckets, present(text.as_py() or "", wanted)).astype(np.int32) for text in batch.column(0)]
        yield pa.record_batch([pa.array(held, pa.list_(pa.int32())), batch.column(1)], names=["held", "label"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = MAX_LABELLED,
                 id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit on the texts of at most ``max_rows`` labelled documents.

    Tasks count and hash the texts; the driver gets at most ``MAX_FEATURES`` ratios and the
    sample's positions among them. Without any labelled text, or with one label only, every
    text gets the share of toxic labels (0 if there are none).
    """
    sample = F.broadcast(labelled_sample(labels, label, max_rows, id_col))
    texts = docs.select(F.col(id_col).alias("sample_id"), F.col(text_col).alias("text")).join(
        sample, "sample_id").select("text", "sample_label")
    counts = texts.mapInArrow(_document_counts, "bucket long, toxic long, clean long").groupBy("bucket").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    sizes = counts.where("bucket = -1").groupBy().agg(F.sum("toxic"), F.sum("clean")).first()
    toxic, clean = sizes[0] or 0, sizes[1] or 0
    bias = float(np.log((toxic + 1e-3) / (clean + 1e-3))) if toxic + clean else -20.0
    if not toxic or not clean:
        return ToxicityModel(np.zeros(0, dtype=np.int64), np.zeros(0), bias)
    ratio = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    surety = F.abs(F.col("ratio")) / F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    chosen = counts.where("bucket >= 0").withColumn("ratio", ratio).withColumn("surety", surety).where(
        F.col("surety") > SUREST).orderBy(F.desc("surety"), "bucket").limit(MAX_FEATURES).select("bucket", "ratio").collect()
    chosen.sort()
    buckets = np.array([r[0] for r in chosen], dtype=np.int64)
    ratios = np.array([r[1] for r in chosen], dtype=np.float64)
    rows = texts.mapInArrow(partial(_features, buckets=buckets), "held array<int>, label int").toArrow()
    weights, bias = _logistic(rows, ratios / max(np.abs(ratios).max(initial=0), 1e-9), bias)
    return ToxicityModel(buckets, weights, bias)


def _logistic(rows: pa.Table, ratios: np.ndarray, bias: float) -> tuple[np.ndarray, float]:
    """Logistic regression on the scaled features, by gradient steps with momentum."""
    held, y = rows["held"].combine_chunks(), (rows["label"].to_numpy() > 0).astype(float)
    column = held.flatten().to_numpy()
    row = np.repeat(np.arange(len(held)), held.value_lengths().to_numpy())
    value = ratios[column]
    w = np.zeros(len(ratios) + 1)
    w[-1] = bias
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        odds = np.bincount(row, value * w[column], len(y)) + w[-1]
        error = (1 / (1 + np.exp(-np.clip(odds, -500, 500))) - y) / len(y)
        slope = np.append(np.bincount(column, value * error[row], len(ratios)) + PENALTY * w[:-1], error.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope * slope
        w -= STEP_SIZE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return w[:-1] * ratios, float(w[-1])


def toxicity_score(model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function that gives each text its chance of being toxic."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()))

    return score
