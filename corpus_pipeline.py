"""Prepares a training corpus: from raw documents to packed sequences, in stages.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with all their columns; the last one
returns where each piece of each document goes. ``run`` writes what each stage returns and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import jaccard_join, language_id, mixing, packing, quality_model
from tillbook.llm.queries import PACK_END_ID, SEQUENCE_LENGTH, tokenizer_path
from tillbook.llm.shared import held_out
from tillbook.sinks.intermediate import written
from tillbook.sources.tables import read_table

#: A text further from every known language than this is taken for none of them.
LEAST_LIKENESS = 0.25


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents in one of the languages that the labelled documents are written in."""
    profiles = language_id.learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    found = language_id.identify(docs.withColumnsRenamed({c: f"_{c}" for c in ("lang_pred", "score")}), profiles)
    kept = found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_LIKENESS)).drop("lang_pred", "score")
    return kept.toDF(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents that the quality network finds more likely good than not."""
    net = quality_model.train(docs, read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))))
    found = quality_model.score(docs.withColumnsRenamed({c: f"_{c}" for c in ("score", "predicted")}), net)
    return found.where("predicted = 1").drop("score", "predicted").toDF(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first document of each class of near-duplicates; of rows that share its doc_id, one."""
    first = jaccard_join.similar_documents(docs).where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes each source's documents as often and as far as its weight asks for."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts all documents into token pieces and packs them into training sequences."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), PACK_END_ID, SEQUENCE_LENGTH)


STAGES = [
    ("language", known_languages),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
