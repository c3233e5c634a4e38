"""From raw documents to training tokens.

Each stage takes the session, the documents that its predecessor kept, as read from Parquet files, and the
folder of the stored tables. All but the last return documents with all their columns; ``run`` stores every stage's result
before the next one reads it, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.llm import queries
from blotter.llm.decontamination import remove_contaminated
from blotter.llm.mixing import mix_documents
from blotter.llm.near_duplicates import drop_near_duplicates
from blotter.llm.quality_rules import keep_good_documents
from blotter.llm.shipping import ship_package
from blotter.llm.token_files import token_summary, write_token_files
from blotter.session import new_work_dir


def quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop short and repetitive documents."""
    ship_package(spark)
    return keep_good_documents(docs)


def duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near copies (five-word shingles, similarity 0.8)."""
    ship_package(spark)
    return drop_near_duplicates(docs, new_work_dir(spark, "duplicates"), stored=True)


def benchmark(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    items = queries.read_table(spark, base, "benchmark")
    return remove_contaminated(docs, items, new_work_dir(spark, "benchmark"), stored=True)


def mixing(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or thin out documents until each source has its share."""
    return mix_documents(docs, new_work_dir(spark, "mixing"))


def tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Write token records and return their summary."""
    ship_package(spark)
    folder = new_work_dir(spark, "tokens")
    write_token_files(docs, folder, queries.vocabulary(), queries.END_ID, by_word=True)
    return token_summary(spark, folder)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", duplicates),
    ("benchmark decontamination", benchmark),
    ("mixing", mixing),
    ("token files", tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = queries.read_table(spark, base, "documents")
    folder = new_work_dir(spark, "pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
