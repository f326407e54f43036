"""One job per operator: ``job(spark, data_dir) -> DataFrame`` over whole tables.

``data_dir`` holds ``documents`` (doc_id, text), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and
``pages`` (page_id, url, html) as Parquet. Rank files of tokenizers are read from
the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    byte_pairs,
    filter_audit,
    hidden_markov,
    licences,
    neighbours,
    quality,
    quality_rules,
    token_spans,
    toxicity,
    web_archive,
)
from ledgerlens.llm.decontamination import benchmark_overlap
from ledgerlens.llm.near_duplicates import near_duplicates
from ledgerlens.llm.storage import new_folder, read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
# Probabilities from which a text counts as good, or as toxic.
GOOD_FROM, TOXIC_FROM = 0.7, 0.3


def ranks() -> byte_pairs.Ranks:
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def held_out(folds: int) -> Column:
    """Documents kept from training: one fold by a checksum of the id. Rows
    without an id are in none."""
    fold = F.crc32(F.col("doc_id").cast("string")) % folds
    return F.coalesce(fold == 2, F.lit(False))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), "id % 20 = 0")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to new archives in the shared folder, read them back, and
    list each page's record with the size and digest of its payload."""
    path = new_folder(spark, "web-archive")
    web_archive.write_archives(read_table(spark, data_dir, "pages"), path)
    kept = F.col("record_type") == "response"
    page = lambda c: F.when(F.col(c) != "", F.col(c)).cast("bigint")
    return web_archive.read_records(spark, path).select(
        page("page").alias("page_id"),
        F.when(kept, F.length("payload")).otherwise(F.col("payload_bytes")).cast("bigint").alias("payload_bytes"),
        F.when(kept, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every document by a model of six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    words, counts = hidden_markov.learn_words(docs.where(~held_out(7)))
    texts = hidden_markov.read_texts(docs, words, counts, keep={"doc_id": F.col("doc_id"), "held_out": held_out(7)})
    return hidden_markov.score(texts, hidden_markov.train(texts, ~F.col("kept.held_out")))


def _judged(docs: DataFrame, score: Column, cut: float) -> DataFrame:
    scored = docs.select("doc_id", held_out(4).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= cut).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents")
    weights = quality.train(docs, read_table(spark, data_dir, "labels").where(~held_out(4)))
    return _judged(docs, quality.probability(spark, weights, F.col("text")), GOOD_FROM)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train(docs, read_table(spark, data_dir, "labels").where(~held_out(4)))
    return _judged(docs, toxicity.probability(spark, model, F.col("text")), TOXIC_FROM)


def tokens_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_spans.line_tokens(read_table(spark, data_dir, "documents"), ranks())


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the result."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", byte_pairs.round_trip(spark, ranks(), F.col("text")).alias("t")).select("doc_id", "t.*")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licences.licence_scan(read_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove in every order, per language."""
    return filter_audit.filter_orders(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document by quality rules with certified cutoffs for each language."""
    return quality_rules.judged(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
