"""Quality classifier by importance resampling.

Two generative models of hashed n-grams are counted: one of target text, one of the raw
corpus. A document's log importance weight is the log ratio of its probability under both.
Adding Gumbel noise and keeping the k largest draws k documents without replacement, in
proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.llm.labels import labelled_sample
from aircast.llm.ngrams import hashed_ngrams
from aircast.session import materialize

NGRAM, HASH_BITS = 3, 16
#: Buckets after those of the n-grams: word pairs that repeat one word, and all other pairs.
REPEATED, CHANGED = 1 << HASH_BITS, (1 << HASH_BITS) + 1
BUCKETS = CHANGED + 1
MAX_TARGETS = 20_000
#: A document whose weight is above minus this many nats isn't clearly raw rather than target.
DOUBT = 10.0
#: Occurrences added to a bucket's count in the target text and to the count expected from the raw
#: text. Rare n-grams then say little, also where few documents are labelled.
PRIOR = 10.0
#: Longer texts count like this many n-grams in the models, so that a few of them don't set the
#: corpus's mix of languages, and like TEXT_NGRAMS in their own weight, so that length alone
#: makes no document sure.
MODEL_NGRAMS, TEXT_NGRAMS = 1000, 200
_BINS, _FEW = 1000, 1000


def _repeats(text: str) -> np.ndarray:
    """Words that repeat the word before them, and words that don't."""
    words = text.split()
    same = sum(map(eq, words, words[1:]))
    return np.array([same, max(len(words) - 1, 0) - same])


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weighted occurrences of each bucket in all texts of a task and in its target texts."""
    total = np.zeros((2, BUCKETS))
    for batch in batches:
        for text, target in zip(batch.column(0), batch.column(1).to_pylist()):
            text = text.as_py() or ""
            share = min(1.0, MODEL_NGRAMS / max(len(text), 1))
            rows = total[:1 + (target == 1)]
            for buckets in hashed_ngrams(text, NGRAM, HASH_BITS, lower=False):
                rows[:, :1 << HASH_BITS] += np.bincount(buckets, minlength=1 << HASH_BITS) * share
            rows[:, REPEATED:] += _repeats(text) * share
    used = np.flatnonzero(total[0])
    yield pa.record_batch([pa.array(used, pa.int64()), pa.array(total[0, used]), pa.array(total[1, used])],
                          names=["bucket", "raw", "target"])


def fit_log_ratios(docs: DataFrame, labels: DataFrame, label: str = "quality", max_targets: int = MAX_TARGETS,
                   id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Log of target over raw probability of each bucket.

    The raw model counts every document. The target model counts those labelled good, at most
    ``max_targets`` of them. Without a target text all ratios are 0.
    """
    good = labelled_sample(labels.where(F.col(label) > 0), label, max_targets, id_col)
    texts = docs.select(F.col(id_col).alias("sample_id"), F.col(text_col).alias("text")).join(
        F.broadcast(good), "sample_id", "left").select("text", F.col("sample_label").isNotNull().cast("int").alias("target"))
    sums = texts.mapInArrow(_bucket_counts, "bucket long, raw double, target double").groupBy("bucket").agg(
        F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow()
    counts = np.zeros((2, BUCKETS))
    counts[:, sums["bucket"].to_numpy()] = sums["raw"].to_numpy(), sums["target"].to_numpy()
    if not counts[1].any():
        return np.zeros(BUCKETS)
    ratios = np.empty(BUCKETS)
    for part in (slice(0, REPEATED), slice(REPEATED, BUCKETS)):
        raw, target = counts[0, part], counts[1, part]
        expected = raw * (target.sum() / max(raw.sum(), 1))
        ratios[part] = np.log((target + PRIOR) / (expected + PRIOR))
    return ratios


def log_weight(ratios: np.ndarray) -> Callable[[Column], Column]:
    """A column function that gives each text its log importance weight.

    Texts of more than ``TEXT_NGRAMS`` n-grams get the weight of that many average ones. Null and
    empty texts get 0.
    """
    table = ratios[:1 << HASH_BITS].astype(np.float32)

    def one(text: str | None) -> float:
        if not text:
            return 0.0
        total = sum(float(table[h].sum(dtype=np.float64)) for h in hashed_ngrams(text, NGRAM, HASH_BITS, lower=False))
        return (total + float(_repeats(text) @ ratios[REPEATED:])) * min(1.0, TEXT_NGRAMS / len(text))

    @F.pandas_udf("double")
    def weight(texts: pd.Series) -> pd.Series:
        return pd.Series([one(text) for text in texts], dtype="float64")

    return weight


def gumbel(seed: int, *keys: str) -> Column:
    """Standard Gumbel noise fixed by the key columns, so that a repeated task draws it again."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(2**52)) + 0.5) / F.lit(float(2**52))
    return -F.log(-F.log(uniform))


def top_k_bound(rows: DataFrame, k: int) -> tuple[float, int | None]:
    """(key, id) of the k-th row by descending ``key`` and ascending ``id``.

    Each pass counts the rows in equal steps of the key and goes on in the step that holds the
    k-th, until few enough rows are left to sort.
    """
    low, high = rows.agg(F.min("key"), F.max("key")).first()
    while True:
        inside = rows.where(F.col("key").between(low, high))
        step = (high - low) / _BINS
        if not step or low + step == low or inside.count() <= _FEW:
            break
        place = F.least(F.floor((F.col("key") - low) / step), F.lit(_BINS - 1)).cast("int")
        for bin_, least, most, count in inside.groupBy(place.alias("bin")).agg(
                F.min("key"), F.max("key"), F.count("*")).orderBy(F.desc("bin")).collect():
            if k <= count:
                break
            k -= count
        low, high = least, most
    last = inside.orderBy(F.desc("key"), F.asc_nulls_last("id")).limit(k).orderBy("key", F.desc_nulls_first("id")).first()
    return last["key"], last["id"]


def resample(spark: SparkSession, docs: DataFrame, ratios: np.ndarray, size: int | None = None, seed: int = 0,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, log_weight, key, kept) of every row of ``docs``; ``kept`` marks the sample.

    ``size`` documents are drawn. By default it is the number of documents that aren't clearly
    raw rather than target text (weights above -``DOUBT``), so clean documents stay and the
    rest goes. Null and empty texts have weight 0. Ties go to the smaller id; rows that are
    equal in id and text stay or go together. An empty table gives no rows.
    """
    weighed = materialize(spark, docs.select(F.col(id_col).alias("id"), log_weight(ratios)(F.col(text_col)).alias("log_weight"))
                          .withColumn("key", F.col("log_weight") + gumbel(seed, "id")), "weights")
    if size is None:
        size = weighed.where(F.col("log_weight") > -DOUBT).count()
    if size <= 0:
        return weighed.withColumn("kept", F.lit(False))
    if size >= weighed.count():
        return weighed.withColumn("kept", F.lit(True))
    key, last = top_k_bound(weighed, size)
    tied = F.lit(True) if last is None else F.col("id") <= F.lit(last)
    return weighed.withColumn("kept", (F.col("key") > key) | ((F.col("key") == key) & F.coalesce(tied, F.lit(False))))
