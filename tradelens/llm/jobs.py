"""One job per question: each takes a session and the folder holding the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm import filter_audit, mixing, multi_index, packing, personal_data, secrets, sharding, toxicity, url_filters, voronoi
from tradelens.llm import near_duplicates as near
from tradelens.llm import repeated_passages as passages
from tradelens.llm.tables import read_table

HELD_OUT = 2


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near.near_duplicates(read_table(spark, root, "documents"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The training sequence and offset of every document's pieces."""
    return packing.pack_documents(read_table(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials found in every document."""
    return secrets.secret_report(read_table(spark, root, "documents"))


def training_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labels of three quarters of the ids; the others are held out to measure accuracy."""
    return read_table(spark, root, "labels").where(F.crc32(F.col("doc_id").cast("string")) % 4 != HELD_OUT)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, and whether its id was held out from learning."""
    scored = toxicity.score_documents(read_table(spark, root, "documents"), training_labels(spark, root))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == HELD_OUT, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate nearest neighbours of every twentieth vector."""
    return multi_index.approximate_neighbours(read_table(spark, root, "embeddings"))


def top_scoring_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Exact best integer inner products of every hundredth vector."""
    return voronoi.exact_neighbours(read_table(spark, root, "embeddings"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.personal_data_report(read_table(spark, root, "documents"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    return url_filters.judge_pages(read_table(spark, root, "pages"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere too."""
    return passages.repeated_passages(read_table(spark, root, "documents"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each quality filter removes, in every order of the filters and language."""
    return filter_audit.filter_audit(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, with the same mix of sources in each shard."""
    return sharding.shard_report(read_table(spark, root, "documents"))
