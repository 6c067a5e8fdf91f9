"""Bounded samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(labels: DataFrame, label: str | Column, max_rows: int, id_col: str = "doc_id") -> DataFrame:
    """(sample_id, sample_label) of at most ``max_rows`` labelled ids, small enough to broadcast.

    The ids with the smallest hashes are taken, so a sample is repeatable and spread over the
    whole table. Rows without an id or a label are left out; of several labels of one id the
    largest counts.
    """
    value = F.col(label) if isinstance(label, str) else label
    known = labels.select(F.col(id_col).alias("sample_id"), value.cast("int").alias("sample_label")).dropna()
    one = known.groupBy("sample_id").agg(F.max("sample_label").alias("sample_label"))
    return one.orderBy(F.xxhash64("sample_id"), "sample_id").limit(max_rows)
