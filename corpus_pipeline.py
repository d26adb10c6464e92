"""From raw documents to packed training sequences: rules, classifier, near-duplicates, packing.

Each stage takes what the one before it kept, written as Parquet and read again. The models are
fitted on the labelled documents of the data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesfeed.llm.bpe import default_folder
from seriesfeed.llm.packing import pack_documents
from seriesfeed.llm.quality_classifier import fit_quality, keep_good
from seriesfeed.llm.quality_rules import fit_rules, keep_passing
from seriesfeed.llm.simhash import keep_one_of_each
from seriesfeed.session import new_work_dir, ship_package
from seriesfeed.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the fixed or the learnt quality rules reject."""
    return keep_passing(docs, fit_rules(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")))


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier finds unlikely to be good."""
    ship_package(spark)
    return keep_good(docs, fit_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    ship_package(spark)
    return keep_one_of_each(docs, shingle=3, distance=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    ship_package(spark)
    return pack_documents(docs, f"{default_folder()}/byte_bpe_50k.json", capacity=2048)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the folder's documents."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
