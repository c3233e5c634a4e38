"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A sketch has a fixed number of coordinates. In each round every shingle is hashed to one coordinate
and leaves its hash there if it is the smallest so far; rounds go on until all are filled, and later rounds
aim at one coordinate each, so that none can stay empty. A coordinate agrees between two documents
with a probability equal to their similarity, as concentrated as with independent hashes, at a cost that
does not grow with coordinates times shingles.

Coordinates are joined into bands. Documents that share a band meet in the group of one of them, where
whole shingle sets are compared. Equal sets are merged beforehand and large groups are cut into parts, so
that no task or join sees all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from blotter.llm.row_numbers import with_row_numbers
from blotter.llm.words import LOWER, Words, blocks, mix, shingle_hashes, words_of
from blotter.operators.components import connected_components

BANDS, ROWS = 40, 6  # a pair of similarity 0.8 shares no band with a probability of 5e-6
THRESHOLD_PERCENT = 80
PART = 256  # documents compared at once
COUNTERS = 1 << 16  # for the frequency of shingles; those that share one count together

SKETCH = "n_shingles bigint, digest array<bigint>, bands array<bigint>"
_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(texts: list[str], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every distinct shingle; a text of fewer than ``n`` words is one shingle."""
    words = words_of(texts, LOWER)
    hashes = words.hashes()
    whole = np.flatnonzero(words.text[: max(0, len(hashes) - n + 1)] == words.text[n - 1 :])
    keys, text = shingle_hashes(hashes, n)[whole], words.text[whole]
    short = _short_texts(words, hashes, n)
    keys, text = np.concatenate((keys, short[0])), np.concatenate((text, short[1]))
    _, first = np.unique(keys + text.astype(np.uint64) * np.uint64(0xA0761D6478BD642F), return_index=True)
    return keys[first], text[first]


def _short_texts(words: Words, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    first = words.first_words()
    short = [(k, first[k], first[k + 1]) for k in np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < n))]
    keys = [mix(shingle_hashes(hashes[a:b], int(b - a)), seed=int(b - a))[0] for _, a, b in short]
    return np.array(keys, dtype=np.uint64), np.array([k for k, *_ in short], dtype=np.int64)


def sketches(keys: np.ndarray, text: np.ndarray, count: int, size: int) -> np.ndarray:
    """One row of ``size`` coordinates per text. Texts without shingles keep empty coordinates."""
    out = np.full(count * size, _EMPTY)
    for turn in range(2 * size):
        if not len(keys):
            break
        drawn = mix(keys, seed=100 + turn)
        place = drawn % np.uint64(size) if turn < size else np.uint64(turn - size)
        # The round comes first, so that earlier rounds win and equal values mean equal shingles.
        np.minimum.at(out, text * size + place.astype(np.int64), np.uint64(turn << 52) | (drawn >> np.uint64(12)))
        unfilled = (out.reshape(count, size) == _EMPTY).any(axis=1)[text]
        keys, text = keys[unfilled], text[unfilled]
    return out.reshape(count, size)


def _sketcher(n: int) -> Callable:
    kind = pa.struct([("n_shingles", pa.int64()), ("digest", pa.list_(pa.int64())), ("bands", pa.list_(pa.int64()))])

    def sketch(texts: list[str]) -> pa.Array:
        keys, text = shingle_sets(texts, n)
        count = len(texts)
        sizes = np.bincount(text, minlength=count)
        digest = np.zeros((count, 2), dtype=np.uint64)
        for k in range(2):
            np.add.at(digest[:, k], text, mix(keys, seed=10 + k))
        rows = sketches(keys, text, count, BANDS * ROWS).reshape(count * BANDS, ROWS)
        bands = shingle_hashes_of_rows(rows).reshape(count, BANDS) + mix(np.arange(BANDS, dtype=np.uint64), seed=12)
        lists = lambda x: pa.ListArray.from_arrays(
            pa.array(np.arange(count + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel().view(np.int64))
        )
        return pa.StructArray.from_arrays([pa.array(sizes), lists(digest), lists(bands)], fields=list(kind))

    return sketch


def shingle_hashes_of_rows(rows: np.ndarray) -> np.ndarray:
    """One hash for each row of values."""
    total = np.zeros(len(rows), dtype=np.uint64)
    for column in rows.T:
        total = mix(total + column, seed=11)
    return total


def sketch_column(text: Column, n: int) -> Column:
    """Number of distinct ``n``-word shingles, a digest of their set, and the band keys of a text."""
    sketch = _sketcher(n)

    def whole(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([sketch(block) for block in blocks(texts)])

    return arrow_udf(whole, SKETCH)(text)


def linked(texts: list[str], n: int, percent: int) -> np.ndarray:
    """Which texts have shingle sets whose intersection is ``percent`` of their union, or more."""
    keys, text = shingle_sets(texts, n)
    sizes = np.bincount(text, minlength=len(texts))
    _, column, copies = np.unique(keys, return_inverse=True, return_counts=True)
    shared = copies[column] > 1
    text, column = text[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(texts), len(texts)))
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, (low, low + 4096)))
        held = np.zeros((len(texts), 4096), dtype=np.float32)
        held[text[part], column[part] - low] = 1
        common += held @ held.T
    return (100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)) & (common > 0)


def _tie(links: np.ndarray, ids: np.ndarray) -> Iterator[tuple[int, int]]:
    """Each linked row with the first row of its connected set."""
    left = np.ones(len(ids), dtype=bool)
    for k in range(len(ids)):
        if left[k]:
            reached = np.zeros(len(ids), dtype=bool)
            frontier = np.arange(len(ids)) == k
            while frontier.any():
                reached |= frontier
                frontier = links[frontier].any(axis=0) & ~reached
            left &= ~reached
            yield from ((int(ids[j]), int(ids[k])) for j in np.flatnonzero(reached) if j != k)


def _compare(n: int, percent: int) -> Callable:
    def compare(group: pa.Table) -> pa.Table:
        ids = group["doc_id"].to_numpy()
        found = list(_tie(linked([t or "" for t in group["text"].to_pylist()], n, percent), ids))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return compare


def _links(members: DataFrame, texts: DataFrame, keys: list[str], n: int, percent: int) -> DataFrame:
    """Links found by comparing the members of each group; ``keys`` name the group."""
    rows = members.join(texts, "doc_id").select(*keys, "doc_id", "text")
    return rows.groupBy(*keys).applyInArrow(_compare(n, percent), "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, folder: str, words: int = 5, percent: int = THRESHOLD_PERCENT, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document: number of distinct shingles, the smallest id that it is linked to through any number
    of others, and whether it is that document.

    Words are runs without ASCII white space, A-Z lowered. Texts without words (null too) are linked with
    nothing; fewer than ``words`` words are one shingle. Rows that repeat an id count as one document; a
    null id is a document of its own and is kept. ``folder`` (new, on shared storage) holds working tables.
    """
    spark = docs.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    source = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    sketched = stored(source.select("doc_id", sketch_column(F.col("text"), words).alias("s")).select("doc_id", "s.*"), "sketches")
    usable = sketched.filter("n_shingles > 0 and doc_id is not null")

    # Equal sets: the smallest id stands for all.
    same = ["n_shingles", F.col("digest")[0].alias("d0"), F.col("digest")[1].alias("d1")]
    classes = stored(usable.groupBy(*same).agg(F.min("doc_id").alias("first")), "classes")
    keyed = usable.select("doc_id", *same)
    copies = keyed.join(classes, ["n_shingles", "d0", "d1"]).filter("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    firsts = usable.join(classes.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")

    # Documents that share a band meet in the group of that one whose hash is smallest, which is mostly
    # the same for all bands of a family.
    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    rank = F.struct(F.xxhash64("doc_id").alias("h"), F.col("doc_id").alias("id"))
    leaders = banded.groupBy("band").agg(F.min(rank).alias("low"), F.max(rank).alias("high")).filter("low != high")
    members = stored(
        banded.join(leaders.select("band", F.col("low.id").alias("leader")), "band").select("leader", "doc_id").distinct(), "members"
    )
    sizes = members.groupBy("leader").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    parts = stored(
        members.join(sizes, "leader").select("leader", "doc_id", "parts", F.pmod(F.xxhash64("doc_id"), "parts").cast("int").alias("part")),
        "parts",
    )
    # The leader itself joins every part of a large group, and so ties the parts together.
    everywhere = parts.filter("parts > 1 and doc_id = leader").select(
        "leader", "doc_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )
    grouped = parts.select("leader", "doc_id", "part").union(everywhere).distinct()
    wanted = stored(members.select("doc_id").distinct(), "wanted")
    texts = stored(source.join(wanted, "doc_id", "left_semi"), "texts")
    links = stored(_links(grouped, texts, ["leader", "part"], words, percent), "links")

    large = parts.filter("parts > 1")
    if not large.isEmpty():
        links = links.union(_rest(large, texts, links, words, percent, folder))
    found = stored(connected_components(links.union(copies), f"{folder}/components"), "found")
    return sketched.join(found, sketched["doc_id"] == found["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def _count_shingles(n: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for block in blocks(batch["text"]):
                keys, _ = shingle_sets(block, n)
                counts += np.bincount((keys % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["counter", "n"])

    return count


def rarest_shingles(texts: list[str], n: int, percent: int, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of each text, with their texts: so many that two texts of ``percent`` similarity share one.

    ``counts`` tells how frequent shingles are. It decides which ones are taken, not whether one is shared.
    """
    keys, text = shingle_sets(texts, n)
    order = np.lexsort((keys, counts[(keys % np.uint64(COUNTERS)).astype(np.int64)], text))
    keys, text = keys[order], text[order]
    sizes = np.bincount(text, minlength=len(texts))
    place = np.arange(len(text)) - (np.cumsum(sizes) - sizes)[text]
    # Similar texts have at least ``percent`` of each one's shingles in common.
    taken = place <= sizes[text] + (-percent * sizes[text]) // 100
    return keys[taken], text[taken]


def _rarest(n: int, percent: int, counts: np.ndarray) -> Callable:
    def rarest(texts: pa.Array) -> pa.Array:
        lists = []
        for block in blocks(texts):
            keys, text = rarest_shingles(block, n, percent, counts)
            ends = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=len(block)))))
            lists.append(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(keys.view(np.int64))))
        return pa.concat_arrays(lists)

    return arrow_udf(rarest, "array<bigint>")


def _rest(large: DataFrame, texts: DataFrame, links: DataFrame, n: int, percent: int, folder: str) -> DataFrame:
    """Links between different parts of large groups.

    Most members of a family are connected by now. Others share a band through a common template only, so the members of
    groups that are not connected yet meet anew: by their rarest shingles, of which similar texts share at least one. In each new group,
    the members outside its largest component are compared with all others: each block of them meets each part once.
    """
    spark = large.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    found = connected_components(links, f"{folder}/families")
    component = F.coalesce("component", "doc_id").alias("component")
    named = large.join(found, large["doc_id"] == found["node"], "left").select("leader", "doc_id", component)
    several = named.groupBy("leader").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high")
    open_members = stored(named.join(several, "leader", "left_semi").select("doc_id", "component").distinct(), "open")

    rows = texts.join(open_members, "doc_id")
    counted = rows.select("text").mapInArrow(_count_shingles(n), "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n"))
    counts = np.zeros(COUNTERS, dtype=np.int64)
    for r in counted.collect():  # COUNTERS rows at most
        counts[r["counter"]] = r["n"]
    keyed = stored(rows.select("doc_id", "component", F.explode(_rarest(n, percent, counts)("text")).alias("shingle")), "rarest")
    shared = keyed.groupBy("shingle").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.min(F.struct(F.xxhash64("doc_id"), "doc_id"))["doc_id"].alias("leader")
    ).filter("low != high")
    members = stored(keyed.join(shared.select("shingle", "leader"), "shingle").select("leader", "doc_id", "component").distinct(), "met")

    counts_of = members.groupBy("leader", "component").count()
    main = counts_of.groupBy("leader").agg(
        F.max(F.struct("count", "component"))["component"].alias("main"), F.ceil(F.sum("count") / PART).cast("int").alias("parts"),
        F.ceil((F.sum("count") - F.max("count")) / PART).cast("int").alias("blocks"),
    )
    sized = members.join(main, "leader")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    one_of = lambda count, seed: F.pmod(F.xxhash64(F.lit(seed), "doc_id"), count).cast("int")
    inner = sized.select("leader", "doc_id", one_of("parts", 0).alias("part"), every("blocks").alias("block"))
    outer = sized.filter("component != main").select("leader", "doc_id", every("parts").alias("part"), one_of("blocks", 1).alias("block"))
    return stored(_links(inner.union(outer).distinct(), texts, ["leader", "part", "block"], n, percent), "more-links")


def drop_near_duplicates(docs: DataFrame, folder: str, doc_id: str = "doc_id", stored: bool = False, **options) -> DataFrame:
    """The documents that are kept, with all their columns: the one with the smallest id of each group.

    Every row is a document, also one without an id or with another's. ``folder`` (new, on shared storage)
    holds working tables, and a copy of the documents unless they are ``stored`` in Parquet files and passed as read.
    """
    numbered, row = with_row_numbers(docs, f"{folder}/input", stored)
    found = near_duplicates(numbered, folder, doc_id=row, **options).select(F.col("doc_id").alias("row"), "component_id")
    ids = numbered.select(F.col(row).alias("row"), F.col(doc_id).alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row"))["row"]
    kept = found.join(ids, "row").groupBy("component_id").agg(first.alias("row"))
    found.join(kept, "row", "left_anti").select(F.col("row").alias(row)).write.parquet(f"{folder}/dropped")
    return numbered.join(docs.sparkSession.read.parquet(f"{folder}/dropped"), row, "left_anti").drop(row)
