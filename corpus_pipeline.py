"""From raw documents to training pieces: five stages, each over all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm import jaccard_join, line_dedup, mixing, pieces, quality
from carepath.session import Scratch


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.with_quality(docs, model).filter(F.col("score") >= quality.GOOD_FROM).select(docs.columns)


def uncommon_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share; n_chars follows the text."""
    return line_dedup.drop_common_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    groups = jaccard_join.jaccard_groups(spark, docs)
    return docs.join(groups.filter("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mixture of sources wants it; ``place`` tells its copies apart."""
    return mixing.mixed(spark, docs).select(*docs.columns, "place")


def training_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the texts into the pieces that a model trains on."""
    return pieces.with_pieces(spark, docs, pieces.model_file(), draw="place").select("doc_id", "source", "lang", "pieces")


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", uncommon_lines),
    ("near duplicates", one_of_each_group),
    ("source mixing", mixed_sources),
    ("piece encoding", training_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents under ``sf_dir``, writing each result before the next begins."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
        scratch.release(docs)
    return docs
