"""Cleans a table of documents and packs what is left into training sequences.

Each stage takes (spark, docs, data_dir) and returns the rows that it keeps with the columns of
``documents``; the last returns the packed pieces. Between stages the rows are written as
Parquet, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.llm import chunk_dedup, importance, packing, simhash, toxicity
from aircast.llm.queries import TOXIC_FROM
from aircast.session import materialize


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def _having(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in the one column of ``ids``."""
    ids = ids.toDF("kept_id")
    return docs.join(ids, docs["doc_id"] == ids["kept_id"], "left_semi")


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents like those labelled good; text that is clearly unlike them goes."""
    ratios = importance.fit_log_ratios(docs, _labels(spark, data_dir))
    return _having(docs, importance.resample(spark, docs, ratios).where("kept").select("id"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    score = toxicity.toxicity_score(toxicity.fit_toxicity(docs, _labels(spark, data_dir)))
    return docs.where(score(F.col("text")) < TOXIC_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of equal texts."""
    return _having(docs, chunk_dedup.exact_duplicates(spark, docs).where("kept").select("id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _having(docs, simhash.near_duplicates(spark, docs, shingle=3, max_bits=2).where("id = component").select("id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of at most 2048."""
    return packing.pack(spark, packing.token_pieces(docs, with_ids=False, numbered=True)).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", keep_good_text),
    ("toxicity", drop_toxic),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, data_dir), name)
    return docs
