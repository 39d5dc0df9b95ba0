"""The text operations applied to whole tables; each query takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import (
    collocations, jaccard_join, language_id, language_model, mixing, packing, quality_model, quality_rules, token_counts, token_files, url_filter)
from tillbook.llm.shared import held_out
from tillbook.sources.tables import read_table

#: Ids that end a document, and the longest sequence and document a model takes.
FILE_END_ID, PACK_END_ID, SEQUENCE_LENGTH = 2, 1, 2048


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from profiles learned on documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    profiles = language_id.learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    found = language_id.identify(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, from labels of documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    net = quality_model.train(docs, read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))))
    found = quality_model.score(docs.select("doc_id", "text"), net)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes, repeats counted."""
    spans, laid = mixing.mix(read_table(spark, tables_dir, "documents"))
    taken = spans.groupBy("doc_id", "row_no").agg(F.sum("length").alias("taken"))
    return laid.join(taken, ["doc_id", "row_no"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents encoded into bit-packed token files, and where each lies in them, as read back."""
    files = token_files.write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"), FILE_END_ID)
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a model's context."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_path("word_bpe_49k.json")).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > SEQUENCE_LENGTH).alias("over_limit"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequence and offset of every piece of every document."""
    docs = read_table(spark, tables_dir, "documents")
    spans = packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), PACK_END_ID, SEQUENCE_LENGTH)
    return spans.select("doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens", "sequence_id", "offset")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept: too short or repetitive ones go, then the rules decide."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    rules = quality_rules.ordered(docs, quality_rules.production_rules())
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    verdict = F.when(failed, F.lit("base")).otherwise(quality_rules.first_failed(rules))
    return (quality_rules.with_text_statistics(docs).withColumn("rejected_by", verdict)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), F.col("rejected_by").isNull().alias("kept"), "rejected_by"))


#: Which pages a crawl takes or leaves whatever their words say.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to take each page, by the longest rule that fits its URL, else by the words in host and path."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    judged = url_filter.judge(pages, URL_RULES, url_filter.learn(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))


def model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable every document is under a trigram model, which learns from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return language_model.score_documents(docs, ~held).select(
        "doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to, and how many documents it is linked to."""
    return jaccard_join.similar_documents(read_table(spark, tables_dir, "documents"))
