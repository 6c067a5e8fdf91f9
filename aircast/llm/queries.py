"""The operations applied to a folder of tables, each as a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.llm import (alignment, chunk_dedup, grid_join, importance, language, packing, pseudo_likelihood, simhash, token_files, toxicity,
                         trie_bpe, url_filter)
from aircast.session import work_path

TOXIC_FROM = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of vectors with a cosine of 0.95 or more; the smallest id of each stays."""
    found = grid_join.near_vectors(spark, _table(spark, data_dir, "embeddings"), 0.95)
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each document reads: summed log-probabilities of its words, each hidden in turn."""
    scored = pseudo_likelihood.score_documents(spark, _table(spark, data_dir, "documents"))
    return scored.withColumnRenamed("id", "doc_id")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    decoded = trie_bpe.decode(trie_bpe.encode(_table(spark, data_dir, "documents")))
    return decoded.select(F.col("id").alias("doc_id"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of each document for text like that labelled good, and whether it is sampled."""
    docs = _table(spark, data_dir, "documents")
    ratios = importance.fit_log_ratios(docs, _table(spark, data_dir, "labels"))
    return importance.resample(spark, docs, ratios).withColumnRenamed("id", "doc_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by the longest matching rule or else by the model."""
    model = url_filter.fit_url_model(url_filter.labelled_urls(spark))
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), model).withColumnRenamed("id", "page_id")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and list each document's place and checksum."""
    files = token_files.write_token_files(spark, _table(spark, data_dir, "documents"), work_path(spark, "tokens"))
    return token_files.read_token_files(files, with_ids=False).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.col("value").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near duplicates that it belongs to."""
    found = simhash.near_duplicates(spark, _table(spark, data_dir, "documents"), shingle=3, max_bits=2)
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is toxic, by a model that never saw the labels of a quarter of the ids."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, with the digest of the normalised text."""
    found = chunk_dedup.exact_duplicates(spark, _table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of at most 2048 tokens."""
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), with_ids=False, numbered=True)
    return packing.pack(spark, pieces).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, by a model that never saw a quarter of the ids."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    predict = language.predicted_language(spark, language.fit_languages(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), predict("text").alias("found")).select("doc_id", "held_out", "found.*")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of two tokenizers that cover the same bytes of each document, and how common their links are."""
    return alignment.align_tokens(spark, _table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
