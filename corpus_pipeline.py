"""A training corpus from raw documents: filtered, free of near copies, mixed and tokenised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.llm import jaccard_join, language_id, mixing, sentencepiece_viterbi, toxicity
from spillway.llm.labelled import held_out
from spillway.session import new_work_dir


def _whole_rows(docs: DataFrame) -> DataFrame:
    """doc_id, text and the row as one struct, so that a table's own columns can have any names and come out unchanged."""
    return docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))


def _known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no known language.

    Texts that are null or have no letter go, and so do texts too far from every language of the documents that are not
    held out.  Copies, repeated ids and rows without an id are judged by their text alone.
    """
    model = language_id.fit(docs.where(~held_out("doc_id")).select("doc_id", "text", "lang"))
    return language_id.identify(_whole_rows(docs), model).where("not lang_rejected").select("row.*")


def _not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity model flags; each row is judged by its text alone, and null and blank texts stay."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out("doc_id"))
    return toxicity.score(_whole_rows(docs), toxicity.fit(docs, labels)).where("toxic_pred = 0").select("row.*")


def _without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Null and blank texts are copies of nothing.  Rows that repeat the smallest id stay together, and rows without an id stay.
    """
    copies = jaccard_join.jaccard_groups(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(copies, F.col("doc_id") == F.col("copy_id"), "left_anti")


def _mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights; null and blank texts have no words and go."""
    return mixing.mixed_documents(docs)


def _tokenised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add every document's SentencePiece ids: columns ids, n_tokens and restored.

    A column of the table that has one of these names gets the suffix ``_before``.
    """
    added = ("ids", "n_tokens", "restored")
    own = docs.toDF(*(f"{c}_before" if c.lower() in added else c for c in docs.columns))
    return sentencepiece_viterbi.encode(_whole_rows(own)).select("row.*", *added)


STAGES = [
    ("language", _known_language),
    ("toxicity", _not_toxic),
    ("near copies", _without_near_copies),
    ("mix", _mixed),
    ("tokens", _tokenised),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the documents table; each writes Parquet that the next one reads."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{k}")
        docs = spark.read.parquet(f"{work}/{k}")
    return docs
