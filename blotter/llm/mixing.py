"""Mixing sources to target weights by repeating or dropping whole documents, in Spark SQL functions.

Tokens are summed per source; a source's repetition rate is its target over its size. Every document
is emitted floor(rate) times, and once more with a probability equal to the fraction, decided by a
hash of the document, so that a rerun draws the same copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.row_numbers import free_name

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_REPEATS = 2.0
SEEDS = 32


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _draw(doc: Column, size: Column, seed: Column | int) -> Column:
    """A number in [0, 1) that depends on the document and the seed alone."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.pmod(F.xxhash64(seed, doc, size), F.lit(1 << 40)) / F.lit(float(1 << 40))


def _copies(rate: Column, draw: Column) -> Column:
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("bigint")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """Target tokens of each source, from rows of (source, source_size).

    Sources in code-point order (null last) take the weights in turn and divide ``share`` times all
    tokens. No target exceeds ``max_repeats`` times its source; what is cut off goes to the others by
    weight. With the sources in order of cap over weight, the common level of those below their cap
    is the largest of the levels that remain after each cap is taken out, so no loop is needed.
    """
    if not 0 < share < max_repeats:
        raise ValueError("share must lie between 0 and max_repeats")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int"))).withColumn(
        "cap", F.col("source_size") * F.lit(float(max_repeats))
    )
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    capped, used = (F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in ("cap", "weight"))
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - capped) / (
        F.sum("weight").over(everything) - used
    )
    return ranked.withColumn("level", level).select(
        "source", "source_size",
        F.least("cap", F.max("level").over(everything) * F.col("weight")).alias("target"),
    )


def source_rates(sized: DataFrame, folder: str, **targets) -> DataFrame:
    """Repetition rate and hash seed of each source, from rows of (doc_id, source, size).

    A whole document is a coarse unit, so a source with few long documents may miss its target by
    chance. Each source therefore draws with the one of ``SEEDS`` hash seeds that brings it nearest.
    The table has one row per source and is stored under ``folder``: Spark then knows its size when it
    plans the join with the documents.
    """
    sums = sized.groupBy("source").agg(F.sum("size").cast("double").alias("source_size"))
    rates = source_targets(sums, **targets).select(
        F.col("source").alias("of_source"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)).alias("rate"),
    )
    rates.write.parquet(f"{folder}/rates")
    rates = sized.sparkSession.read.parquet(f"{folder}/rates")
    taken = [
        F.sum(F.col("size") * _copies(F.col("rate"), _draw(F.col("doc_id"), F.col("size"), seed))).alias(f"taken_{seed}")
        for seed in range(SEEDS)
    ]
    misses = F.array(*(F.struct(F.abs(F.col(f"taken_{s}") - F.col("aim")), F.lit(s).alias("seed")) for s in range(SEEDS)))
    seeded = (
        sized.join(rates, F.col("source").eqNullSafe(F.col("of_source")))
        .groupBy("of_source", "source_size", "rate", F.col("target").alias("aim"))
        .agg(*taken)
        .select("of_source", "source_size", F.col("aim").alias("target"), "rate", F.array_min(misses)["seed"].alias("seed"))
    )
    seeded.write.parquet(f"{folder}/seeded")
    return sized.sparkSession.read.parquet(f"{folder}/seeded")


def _sizes(docs: DataFrame, folder: str, doc_id: str, text: str, source: str) -> DataFrame:
    """Word counts stored under ``folder``, so that the texts are counted once."""
    docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")
    ).write.parquet(f"{folder}/sizes")
    return docs.sparkSession.read.parquet(f"{folder}/sizes")


def mixing_plan(
    docs: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text", source: str = "source", **targets
) -> DataFrame:
    """One row per document: size, its source's size and target, its copies and the tokens they take.

    Null sources form a source of their own. Documents without words have size 0 and may be drawn like
    any other. Rows that repeat a document id and size draw alike. ``folder`` holds working tables.
    """
    sized = _sizes(docs, folder, doc_id, text, source)
    rates = source_rates(sized, folder, **targets)
    copies = _copies(F.col("rate"), _draw(F.col("doc_id"), F.col("size"), F.col("seed")))
    return sized.join(rates, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "doc_id", "source", "size", F.col("source_size").cast("bigint").alias("source_size"), "target",
        copies.alias("copies"), (F.col("size") * copies).alias("taken"),
    )


def mix_documents(
    docs: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text", source: str = "source", **targets
) -> DataFrame:
    """The mixed corpus: each document as often as the plan says, with all its columns."""
    mix, copy = (free_name(name, docs.columns) for name in ("_mix", "_copy"))
    rates = source_rates(_sizes(docs, folder, doc_id, text, source), folder, **targets).select(
        F.struct("of_source", "rate", "seed").alias(mix)
    )
    copies = _copies(F.col(f"{mix}.rate"), _draw(F.col(doc_id), word_count(F.col(text)), F.col(f"{mix}.seed")))
    return (
        docs.join(rates, docs[source].eqNullSafe(F.col(f"{mix}.of_source")))
        .withColumn(copy, F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
        .select(*(docs[f"`{c}`"] for c in docs.columns))
    )
