"""Named reports of the corpus operators, each (spark, tables folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.llm import (
    importance_sample,
    jaccard_join,
    language_id,
    main_text,
    mixing,
    personal_data,
    sentencepiece_viterbi,
    token_files,
    topk_search,
    toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings nearest to every fiftieth one, by integer inner product."""
    vectors = _table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), topk_search.scaled_floor(F.col("embedding")).alias("vector")
    )
    return topk_search.top_k(vectors.where("id % 50 = 0"), vectors, 5)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.pages_text(_table(spark, folder, "pages"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by four-word shingles with a similarity of at least 0.85."""
    return jaccard_join.jaccard_groups(_table(spark, folder, "documents"), shingle_words=4, num=85, den=100)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document."""
    return language_id.documents_language(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place and checksum of every document's ids in token files."""
    return token_files.documents_tokens(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a weighted mix of all sources takes of every document."""
    return mixing.documents_mix(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity.documents_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return sentencepiece_viterbi.documents_pieces(_table(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.documents_personal_data(_table(spark, folder, "documents"))


def target_resample(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark texts."""
    drawn = importance_sample.importance_sample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
