"""The operators applied to the stored tables, each with production parameters over whole tables.

Every function takes a session and the folder of ``<table>.parquet`` tables. Working tables go to new
folders under the shared folder that the session names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (
    chat, compression_classifier, conversation_trie, decontamination, licenses, mixing, near_duplicates, pseudonyms,
    quality_rules, secrets, token_files, toxicity, word_runs,
)
from blotter.llm.shipping import ship_package
from blotter.session import new_work_dir
from blotter.sources import tables

VOCABULARY = "word_bpe_49k.json"
END_ID = 1


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    ship_package(spark)
    return tables.read_table(spark, base, name)


def vocabulary() -> str:
    """The tokenizer file, in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_records(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token records and summarise them from the files."""
    folder = new_work_dir(spark, "tokens")
    token_files.write_token_files(read_table(spark, base, "documents"), folder, vocabulary(), END_ID, by_word=True)
    return token_files.token_summary(spark, folder)


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Render all conversations and digest what a reader recovers from the rendered text."""
    ship_package(conversations.sparkSession)
    return chat.chat_digests(chat.format_chats(conversations))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score all documents with a compression model fitted on labelled ones."""
    docs = read_table(spark, base, "documents")
    model = compression_classifier.fit_quality_model(docs, read_table(spark, base, "labels"))
    return compression_classifier.quality_scores(docs, model)


def duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Group all documents whose sets of word pairs are 80 % alike."""
    return near_duplicates.near_duplicates(read_table(spark, base, "documents"), new_work_dir(spark, "duplicates"), words=2)


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Find benchmark passages in all documents."""
    hits = decontamination.benchmark_hits(
        read_table(spark, base, "documents"), read_table(spark, base, "benchmark"), new_work_dir(spark, "benchmark")
    )
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def repetition_report(spark: SparkSession, base: str) -> DataFrame:
    """Judge all documents by the quality rules."""
    return quality_rules.quality_report(read_table(spark, base, "documents"))


def pseudonymized_documents(spark: SparkSession, base: str, key: str) -> DataFrame:
    """Replace personal data in all documents. Whoever has the ``key`` can undo it."""
    return pseudonyms.pseudonymize_documents(read_table(spark, base, "documents"), key)


def license_report(spark: SparkSession, base: str) -> DataFrame:
    """Find licence statements in all documents."""
    return licenses.license_report(read_table(spark, base, "documents"))


def secret_report(spark: SparkSession, base: str) -> DataFrame:
    """Find credentials in all documents."""
    return secrets.secret_report(read_table(spark, base, "documents"))


def mixing_plan(spark: SparkSession, base: str) -> DataFrame:
    """Plan how often each document enters a mix of all sources."""
    plan = mixing.mixing_plan(read_table(spark, base, "documents"), new_work_dir(spark, "mixing"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find the stretches of all documents that repeat themselves."""
    ship_package(docs.sparkSession)
    return word_runs.run_report(docs)


def shared_beginnings(chats: DataFrame) -> DataFrame:
    """Build the prefix trie of all conversations."""
    spark = chats.sparkSession
    ship_package(spark)
    return conversation_trie.conversation_trie(chats, new_work_dir(spark, "trie"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score all documents with a lexicon learned from labelled ones."""
    docs = read_table(spark, base, "documents")
    model = toxicity.fit_toxicity_model(docs, read_table(spark, base, "labels"), new_work_dir(spark, "toxicity"))
    return toxicity.toxicity_scores(docs, model)
