"""Corpus jobs as functions of (spark, folder of Parquet tables).

Each job applies one operator with production settings to a whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    backoff_scores,
    contamination,
    hard_negatives,
    language_id,
    lexical_search,
    ngram_join,
    packing,
    personal_data,
    quality_rules,
    repeated_passages,
    toxicity,
    vector_groups,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return ngram_join.link_near_copies(_table(spark, root, "documents"), size=3, percent=90)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of the training sequences that hold every document, with a checksum of their token ids."""
    vocabulary = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    pieces = packing.pack_documents(_table(spark, root, "documents"), vocabulary, end_id=2)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document, and whether the rules keep it."""
    return quality_rules.measure_quality(_table(spark, root, "documents"))


def _part(of: int) -> Column:
    """A stable part of the rows, from 0 to ``of`` - 1, by ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out of the learning."""
    docs = _table(spark, root, "documents")
    model = language_id.train_language_model(docs.where(_part(5) != 0))
    return model.predict(docs).withColumn("held_out", _part(5) == 0)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; labels of a quarter of the documents are held out of the learning."""
    docs = _table(spark, root, "documents")
    model = toxicity.train_toxicity_model(docs, _table(spark, root, "labels").where(_part(4) != 2))
    return model.score(docs).select("doc_id", (_part(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    found = personal_data.find_personal_data(_table(spark, root, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(personal_data.spans_text("base"), 256).alias("base_sha256"), personal_data.spans_text("spans").alias("spans"))


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier document, or an earlier place in it, has."""
    return repeated_passages.remove_repeated_passages(_table(spark, root, "documents"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the passage and its place."""
    return contamination.find_benchmark_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def backoff_scores_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document's words are by the word pairs of all others."""
    return backoff_scores.score_documents(_table(spark, root, "documents"))


def similar_vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more."""
    return vector_groups.link_similar_vectors(_table(spark, root, "embeddings"), least_cosine=0.95)


def hard_negatives_of_anchors(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh gets a neighbouring label, to mix the classes."""
    rows = _table(spark, root, "embeddings").where("label is not null and vec_id is not null and embedding is not null")
    rows = rows.where(~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vector = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    rows = rows.select("vec_id", label.alias("label"), vector.alias("vector"))
    return hard_negatives.mine_hard_negatives(rows, rows.where("vec_id % 100 = 0"))


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that answer each benchmark item best by its words."""
    return lexical_search.search_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"), count=50)
