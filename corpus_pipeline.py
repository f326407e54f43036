"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

``run(spark, data_dir)`` applies the stages in order. Each one takes all that its
predecessor kept, written as Parquet, and returns the documents it keeps with
their columns; the last returns their token ids. The functions also need the
folder for its ``labels`` and ``benchmark`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import byte_pairs, jobs, quality, toxicity
from ledgerlens.llm.decontamination import benchmark_overlap
from ledgerlens.llm.near_duplicates import near_duplicates
from ledgerlens.llm.storage import read_table, written

# Documents that share so much of their five-word shingles are near copies. A pair
# of similarity 0.80 shares no band with probability (1 - 0.8^5)^30, about 7 in a million.
NEAR_PERCENT, NEAR_BANDS = 80, 30


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are probably not toxic; all, if there are no labels to learn from."""
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    if not (len(model.words) and model.curve.any()):
        return docs
    return docs.where(toxicity.probability(spark, model, F.col("text")) < jobs.TOXIC_FROM)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of good quality; all, if there are no labels to learn from."""
    weights = quality.train(docs, read_table(spark, data_dir, "labels"))
    if not weights.any():
        return docs
    return docs.where(quality.probability(spark, weights, F.col("text")) >= jobs.GOOD_FROM)


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a number of their own, and the name of its column."""
    name = "_row"
    while name in docs.columns:
        name += "_"
    return written(docs.withColumn(name, F.monotonically_increasing_id()), "numbered-rows"), name


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each near-duplicate group, that with the smallest id. Repeated
    rows and rows without an id are members like all others; rows without words
    are repeated only if they have the same id."""
    rows, row = _numbered(docs)
    groups = near_duplicates(rows, id_col=row, percent=NEAR_PERCENT, bands=NEAR_BANDS)
    empty = F.col("n_shingles") == 0
    kept = (
        groups.join(rows.select(row, "doc_id"), row)
        .groupBy(empty, F.when(empty, F.col("doc_id")), F.when(~empty | F.col("doc_id").isNull(), F.col("component_id")))
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))[row].alias(row))
    )
    return rows.join(kept.select(row), row, "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Rows without a passage of the benchmark, each judged by its own text: their
    ids may be null or repeated."""
    rows, row = _numbered(docs)
    found = benchmark_overlap(rows, read_table(spark, data_dir, "benchmark"), id_col=row).where("contaminated")
    return rows.join(found.select(row), row, "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, packed as little-endian 32-bit integers."""
    return byte_pairs.encoded_documents(docs, jobs.ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
