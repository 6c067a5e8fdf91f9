"""Language identification: multinomial naive Bayes over hashed character n-grams.

Tasks count the n-grams of every labelled text. The counts become a small matrix of
log-probabilities, one row per n-gram and one column per language, which every task gets.
A batch of texts is scored by adding up the matrix rows of the n-grams that occur in each text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.llm.ngrams import hashed_ngrams

NGRAM, HASH_BITS = 3, 16
#: Numbers in the matrix at most. With very many languages, n-grams share rows so that it stays this small.
MAX_CELLS = 16_000_000
SMOOTHING = 0.5
#: Given to texts without a letter.
UNDETERMINED = "und"
#: N-grams times languages added up at a time.
_BLOCK = 4_000_000
_LETTER = re.compile(r"[^\W\d_]")


@dataclass
class LanguageModel:
    """Languages in order, their log-probabilities per n-gram bucket, and their log shares of the texts."""

    languages: list[str]
    table: np.ndarray
    shares: np.ndarray

    def _log_odds(self, texts: list[str]) -> np.ndarray:
        """Log of each text's joint probability with each language."""
        bits = len(self.table).bit_length() - 1
        sums = np.tile(self.shares, (len(texts), 1))
        held, owners, size = [], [], 0

        def flush() -> None:
            starts = np.cumsum([0, *map(len, held[:-1])])
            np.add.at(sums, owners, np.add.reduceat(self.table[np.concatenate(held)], starts, axis=0, dtype=np.float64))

        for row, text in enumerate(texts):
            for buckets in hashed_ngrams(text, NGRAM, bits):
                held.append(buckets)
                owners.append(row)
                size += len(buckets)
                if size * len(self.languages) >= _BLOCK:
                    flush()
                    held, owners, size = [], [], 0
        if held:
            flush()
        return sums

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; ties go to the first in order."""
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        known = [row for row, text in enumerate(texts) if self.languages and text and _has_letter(text)]
        if known:
            odds = self._log_odds([texts[row] for row in known])
            best = odds.argmax(axis=1)
            scores[known] = 1 / np.exp(odds - odds.max(axis=1, keepdims=True)).sum(axis=1)
            for row, language in zip(known, best.tolist()):
                names[row] = self.languages[language]
        return names, scores


def _has_letter(text: str) -> bool:
    return any(found.group().isalpha() for found in _LETTER.finditer(text))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each bucket in a task's texts of each language; bucket -1 counts the texts."""
    counts: dict[str, np.ndarray] = {}

    def passed_on() -> Iterator[pa.RecordBatch]:
        for language, found in counts.items():
            used = np.flatnonzero(found)
            yield pa.record_batch([pa.array([language] * len(used), pa.string()), pa.array(np.where(used == 1 << HASH_BITS, -1, used)),
                                   pa.array(found[used])], names=["language", "bucket", "n"])
        counts.clear()

    for batch in batches:
        for text, language in zip(batch.column(0), batch.column(1).to_pylist()):
            if language not in counts and len(counts) * 2**HASH_BITS >= MAX_CELLS:
                yield from passed_on()
            found = counts.setdefault(language, np.zeros((1 << HASH_BITS) + 1, np.int64))
            found[-1] += 1
            for buckets in hashed_ngrams(text.as_py() or "", NGRAM, HASH_BITS):
                found[:-1] += np.bincount(buckets, minlength=1 << HASH_BITS)
    yield from passed_on()


def fit_languages(docs: DataFrame, text_col: str = "text", language_col: str = "lang") -> LanguageModel:
    """Count the n-grams of every text that has a language.

    Null and empty texts count only towards the language's share of texts. Without any language
    the model knows none, and every text stays undetermined.
    """
    texts = docs.select(F.col(text_col).alias("text"), F.col(language_col).alias("language")).where("language IS NOT NULL")
    counts = texts.mapInArrow(_counts, "language string, bucket long, n long")
    languages = [r[0] for r in texts.select("language").distinct().orderBy("language").collect()]
    shift = 0
    while len(languages) << (HASH_BITS - shift) > MAX_CELLS and shift < HASH_BITS:
        shift += 1
    place = F.when(F.col("bucket") < 0, -1).otherwise(F.shiftright("bucket", shift))
    sums = counts.groupBy("language", place.alias("bucket")).agg(F.sum("n").alias("n")).toArrow()
    column = np.searchsorted(np.array(languages, dtype=object), np.array(sums["language"].to_pylist(), dtype=object))
    bucket, n = sums["bucket"].to_numpy(), sums["n"].to_numpy()
    table, shares = np.zeros((1 << (HASH_BITS - shift), len(languages))), np.ones(len(languages))
    known = bucket >= 0
    table[bucket[known], column[known]] = n[known]
    shares[column[~known]] = n[~known]
    table = np.log(table + SMOOTHING) - np.log(table.sum(axis=0) + SMOOTHING * len(table))
    return LanguageModel(languages, table.astype(np.float32), np.log(shares / max(shares.sum(), 1)))


def predicted_language(spark: SparkSession, model: LanguageModel) -> Callable[[Column], Column]:
    """A column function that gives each text a struct of ``lang_pred`` and ``score``, its probability.

    Null texts and texts without a letter are undetermined, with a score of 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = shared.value.predict(texts.tolist())
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return predict
