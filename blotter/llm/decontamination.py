"""Finding passages of benchmark items in documents, as a prefix-filtered set join.

An item is cut into windows of ten words (a shorter item is one window) and each window into shingles
of up to three words. A document that holds a window holds all its shingles, so it is enough to join on
one of them: shingles are ordered by how rarely they occur in the documents, and the rarest is the
window's prefix. Candidates must leave room for the whole window at the right place, and are then
compared word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from blotter.llm.row_numbers import with_row_numbers
from blotter.llm.words import ALNUM, blocks, shingle_hashes, words_of

WINDOW = 10
SHINGLE = 3
FILTER_BITS = 1 << 22  # size of the shingle filter sent to the tasks, whatever the number of items

PASSAGES = "n_words bigint, passages array<struct<start:int, words:array<string>>>"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def item_windows(items: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """One row per window of an item: (item, words). Items without words have none."""
    words = F.regexp_extract_all(F.translate(F.col(text), _UPPER, _LOWER), F.lit(_WORD), F.lit(0))
    listed = items.select(F.col(item_id).cast("string").alias("item"), words.alias("all")).filter(F.size("all") > 0)
    begin = F.explode(F.sequence(F.lit(0), F.greatest(F.size("all") - window, F.lit(0))))
    return listed.select("item", "all", begin.alias("at")).select("item", F.slice("all", F.col("at") + 1, window).alias("words"))


def _shingles(words: Column, n: int) -> Column:
    """The array of ``n``-word shingles of an array of words, in order."""
    return F.transform(F.sequence(F.lit(1), F.size(words) - n + 1), lambda k: F.array_join(F.slice(words, k, n), " "))


def _filter_places(n: int) -> Callable:
    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in blocks(batch.column(0)):
                found = np.unique(shingle_hashes(words_of(texts, ALNUM).hashes(), n) % np.uint64(FILTER_BITS))
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64))], ["place"])

    return places


def shingle_filter(items: DataFrame, text: str, n: int) -> np.ndarray:
    """A fixed-size bit map of all item shingles. Other shingles pass rarely, item shingles always."""
    places = items.select(F.coalesce(F.col(text), F.lit("")).alias("text")).mapInArrow(_filter_places(n), "place bigint")
    words = places.groupBy(F.expr("place div 32").alias("k")).agg(F.bit_or(F.expr("shiftleft(1L, int(place % 32))")).alias("bits"))
    bits = np.zeros(FILTER_BITS // 32, dtype="<u4")
    for row in words.collect():  # at most FILTER_BITS / 32 rows
        bits[row["k"]] = row["bits"]
    return bits


def _candidates(bits: np.ndarray, n: int, least: int) -> Callable:
    """Stretches of at least ``least`` words in which every shingle passes the filter."""

    def scan(texts: list[str]) -> list[dict]:
        words = words_of(texts, ALNUM)
        first = words.first_words()
        place = shingle_hashes(words.hashes(), n) % np.uint64(FILTER_BITS)
        passes = (bits[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32)) & 1 == 1
        passes &= words.text[: len(passes)] == words.text[n - 1 :]  # no shingle spans two texts
        change = np.flatnonzero(np.diff(np.concatenate(([False], passes, [False])).astype(np.int8)))
        found: list[dict] = [{"n_words": int(k), "passages": []} for k in np.diff(first)]
        for begin, end in change.reshape(-1, 2):  # shingles; the stretch has n - 1 words more
            text = words.text[begin]
            stop = end
            while begin < stop:
                # Neighbouring texts never join: their border shingles fail above, except for n = 1.
                last = min(stop, first[text + 1])
                if last - begin + n - 1 >= least:
                    raw = words.data[words.starts[begin] : words.ends[last + n - 2]].tobytes().decode("utf-8", "surrogatepass")
                    held = [w for w in raw.split(" ") if w]  # other white space is part of a word
                    found[text]["passages"].append({"start": int(begin - first[text]), "words": held})
                begin, text = last, text + 1
        return found

    kind = pa.struct([
        ("n_words", pa.int64()),
        ("passages", pa.list_(pa.struct([("start", pa.int32()), ("words", pa.list_(pa.string()))]))),
    ])

    def candidates(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array(scan(block), kind) for block in blocks(texts)])

    return candidates


def benchmark_hits(
    docs: DataFrame, items: DataFrame, folder: str, window: int = WINDOW,
    doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Per document: its words, those inside any item window, and the sorted ids of the items found.

    Words are runs of ASCII letters, digits and characters beyond ASCII, A-Z lowered. Null and empty
    texts have no words. Rows that repeat a document id are judged one by one. ``folder`` (new, on shared
    storage) holds the candidate passages, so that texts are read once.
    """
    spark = docs.sparkSession
    windows = item_windows(items, item_id, item_text, window)
    least = windows.agg(F.min(F.size("words"))).first()[0] or window
    n = min(SHINGLE, least)
    scan = arrow_udf(_candidates(shingle_filter(items, item_text, n), n, least), PASSAGES)
    docs.select(F.col(doc_id).alias("doc_id"), scan(F.col(text)).alias("s")).select(
        "doc_id", "s.*", F.monotonically_increasing_id().alias("row")
    ).write.parquet(f"{folder}/passages")
    stored = spark.read.parquet(f"{folder}/passages")

    passages = stored.select("row", F.explode("passages").alias("p")).select("row", "p.start", "p.words")
    spots = passages.select("row", "start", "words", F.posexplode(_shingles(F.col("words"), n)).alias("at", "shingle"))
    counts = passages.select(F.explode(F.array_distinct(_shingles(F.col("words"), n))).alias("shingle")).groupBy("shingle").count()
    parts = windows.select("item", "words", F.posexplode(_shingles(F.col("words"), n)).alias("offset", "shingle"))
    # A window with a shingle that no document has cannot occur: its count stays null and sorts first.
    prefixes = (
        parts.join(counts, "shingle", "left")
        .groupBy("item", F.col("words").alias("window"))
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset")).alias("rarest"))
        .filter(F.col("rarest.count") > 0)
        .select("item", "window", "rarest.shingle", "rarest.offset")
    )
    begin = F.col("at") - F.col("offset")
    length = F.size("window")
    hits = spots.join(prefixes, "shingle").filter(
        (begin >= 0) & (begin + length <= F.size("words")) & (F.slice("words", begin + 1, length) == F.col("window"))
    )
    first = F.col("start") + begin
    per_row = hits.groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct(first.alias("start"), (first + length).alias("end")))).alias("spans"),
        F.sort_array(F.collect_set("item")).alias("items"),
    )
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda done, s: F.struct(
            F.greatest(done["end"], s["end"]).alias("end"),
            (done["words"] + F.greatest(F.lit(0), s["end"] - F.greatest(done["end"], s["start"]))).alias("words"),
        ),
    )["words"]
    found = per_row.select("row", covered.cast("bigint").alias("n_hit"), "items")
    return stored.select("row", "doc_id", "n_words").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def remove_contaminated(docs: DataFrame, items: DataFrame, folder: str, stored: bool = False, **names) -> DataFrame:
    """The documents without any item window, with all their columns. Every row is judged by its own text,
    whatever its id. ``folder`` (new, on shared storage) holds working tables, and a copy of the documents unless
    they are ``stored`` in Parquet files and passed as read."""
    numbered, row = with_row_numbers(docs, f"{folder}/input", stored)
    hits = benchmark_hits(numbered, items, folder, **names | {"doc_id": row}).filter("n_hit > 0")
    hits.select(F.col("doc_id").alias(row)).write.parquet(f"{folder}/contaminated")
    return numbered.join(docs.sparkSession.read.parquet(f"{folder}/contaminated"), row, "left_anti").drop(row)
