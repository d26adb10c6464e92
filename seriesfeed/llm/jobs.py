"""Corpus jobs over a folder of tables: `job(spark, data_dir)` applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesfeed.llm.bpe import decode_ids, default_folder, encode_texts
from seriesfeed.llm.knn_join import top_k_join
from seriesfeed.llm.language import detect_languages, fit_languages
from seriesfeed.llm.licences import fit_licences, scan_licences
from seriesfeed.llm.packing import pack_documents
from seriesfeed.llm.phrases import mine_phrases
from seriesfeed.llm.quality_classifier import fit_quality, score_quality
from seriesfeed.llm.quality_rules import fit_rules, judge_documents
from seriesfeed.llm.samples import in_training_fold
from seriesfeed.llm.sharding import shard_documents
from seriesfeed.llm.simhash import similar_documents
from seriesfeed.llm.token_counts import count_tokens
from seriesfeed.llm.toxicity import fit_severity, grade_toxicity
from seriesfeed.session import ship_package
from seriesfeed.sources.tables import read_table


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table whose rows Python on the executors may work on."""
    ship_package(spark)
    return read_table(spark, data_dir, name)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector, in whole steps of 1/1024."""
    steps = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors = _table(spark, data_dir, "embeddings").where(finite).select("vec_id", steps.alias("vector"))
    found = top_k_join(vectors.where("vec_id % 100 = 0"), vectors, k=10)
    return found.withColumn("score", F.col("score").cast("long"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones outside the held-out fold."""
    documents = _table(spark, data_dir, "documents")
    scores = score_quality(documents, fit_quality(documents, read_table(spark, data_dir, "labels")))
    return scores.select("doc_id", (~in_training_fold(F.col("doc_id"))).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and the verdict of the fixed and learnt rules."""
    documents = read_table(spark, data_dir, "documents")
    return judge_documents(documents, fit_rules(documents, read_table(spark, data_dir, "labels")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    documents = _table(spark, data_dir, "documents")
    return grade_toxicity(documents, fit_severity(documents, read_table(spark, data_dir, "labels")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates that it belongs to."""
    found = similar_documents(_table(spark, data_dir, "documents"), shingle=3, distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them."""
    file = f"{tokenizer_folder or default_folder()}/word_bpe_49k.json"
    found = decode_ids(encode_texts(_table(spark, data_dir, "documents"), file), file)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document, in forty shards of nearly equal bytes; equal texts stay together."""
    found = shard_documents(read_table(spark, data_dir, "documents"), shards=40)
    return found.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2,048 tokens."""
    file = f"{tokenizer_folder or default_folder()}/byte_bpe_50k.json"
    return pack_documents(_table(spark, data_dir, "documents"), file, capacity=2048).withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from those outside the held-out fold."""
    documents = _table(spark, data_dir, "documents")
    found = detect_languages(documents, fit_languages(documents))
    return found.withColumn("held_out", ~in_training_fold(F.col("doc_id")))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, by line and licence family."""
    documents = _table(spark, data_dir, "documents")
    return scan_licences(documents, fit_licences(documents))


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in each language."""
    return mine_phrases(_table(spark, data_dir, "documents"), least=10, top=2000)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a context of 1,024 tokens."""
    file = f"{tokenizer_folder or default_folder()}/byte_bpe_50k.json"
    return count_tokens(_table(spark, data_dir, "documents"), file).withColumn("over_limit", F.col("n_tokens") > 1024)
