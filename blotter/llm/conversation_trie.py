"""The prefix trie of conversations: which beginnings several conversations share, and what training on them once saves.

A node stands for a sequence of first turns. Each prefix has a digest that continues the digest of the prefix before it. A
count-min sketch of all digests never counts too few, so a count of one proves that no other conversation begins like this;
all longer prefixes of that conversation are then its own too, and their nodes are written on the spot. Only
prefixes that may be shared are shuffled, to be counted exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

SKETCH_ROWS = 4
# Counters in a row of the sketch: four for each prefix, up to this many. Beyond that, more prefixes
# are shuffled and the sketch stays at 32 MB (a bit for each counter, set when it is above one).
MAX_WIDTH = 1 << 26
BLOCK = 1 << 16  # counters that are merged together

_EMPTY = hashlib.sha256(b"").hexdigest()


def gather_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation with its ``turns`` (role, text) in order of ``turn`` (null first), equal ones by role and text.

    Null roles and texts become empty strings; repeated rows stay.
    """
    row = F.struct(F.col(turn).alias("turn"), *(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))))
    ordered = F.sort_array(F.collect_list(row))
    return turns.groupBy(F.col(conv_id).alias("conv_id")).agg(
        F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")
    )


def _digests(turns: pa.Array) -> pa.Array:
    """For each conversation the digests of its prefixes, shortest first, and the bytes of each text."""
    found, sizes = [], []
    for conversation in turns.to_pylist():
        digest, chain, lengths = b"", [], []
        for turn in conversation or ():
            role, text = (turn[c].encode("utf-8", "surrogatepass") for c in ("role", "text"))
            digest = hashlib.blake2b(digest + len(role).to_bytes(8, "little") + role + text, digest_size=16).digest()
            chain.append(digest)
            lengths.append(len(text))
        found.append(chain)
        sizes.append(lengths)
    return pa.StructArray.from_arrays(
        [pa.array(found, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int64()))], ["digests", "sizes"]
    )


def _slots(digests: pa.Array, width: int) -> np.ndarray:
    """The counter of each digest in each row of the sketch."""
    halves = np.frombuffer(b"".join(digests.to_pylist()), dtype=np.uint64).reshape(-1, 2)
    return np.stack([(halves[:, 0] + np.uint64(k) * (halves[:, 1] | np.uint64(1))) % np.uint64(width) for k in range(SKETCH_ROWS)]).astype(np.int64)


def _partial_counts(width: int):
    """Sketch of one task's prefixes: per block the counters that are one, and those above."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = [_slots(b.column(0).flatten(), width) for b in batches]
        if not slots:
            return
        rows = np.concatenate(slots, axis=1) + np.arange(SKETCH_ROWS)[:, None] * width
        used, count = np.unique(rows, return_counts=True)
        first = np.flatnonzero(np.diff(used // BLOCK, prepend=-1))
        for low, high in zip(first, [*first[1:], len(used)]):
            place, many = (used[low:high] % BLOCK).astype(np.uint16), count[low:high] > 1
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([used[low] // BLOCK], pa.int64()),
                "once": pa.array([place[~many].tobytes()], pa.binary()), "more": pa.array([place[many].tobytes()], pa.binary()),
            })

    return count


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the partial sketches of this task's blocks; one bit remains for each counter."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for row in batch.to_pylist():
            counters = sums.setdefault(row["block"], np.zeros(BLOCK, dtype=np.uint8))
            for name, step in (("once", 1), ("more", 2)):
                place = np.frombuffer(row[name], dtype=np.uint16)
                counters[place] = np.minimum(counters[place] + step, 2)
    for block, counters in sums.items():
        yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int64()), "bits": pa.array([np.packbits(counters > 1).tobytes()])})


def _sketch(paths: DataFrame, prefixes: int) -> tuple[np.ndarray, int]:
    """The merged sketch, at most ``SKETCH_ROWS * MAX_WIDTH`` bits, and the width of its rows."""
    width = min(MAX_WIDTH, max(BLOCK, 1 << (4 * prefixes).bit_length()))
    parts = paths.select("digests").mapInArrow(_partial_counts(width), "block bigint, once binary, more binary")
    bits = np.zeros(SKETCH_ROWS * width // 8, dtype=np.uint8)
    for row in parts.repartition("block").mapInArrow(_merge_counts, "block bigint, bits binary").toLocalIterator():
        bits[row["block"] * BLOCK // 8 : (row["block"] + 1) * BLOCK // 8] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits, width


def _possibly_shared(digests: Column, bits: np.ndarray, width: int) -> Column:
    """How many first prefixes of a conversation the sketch does not prove to be its own."""

    def screen(column: pa.Array) -> pa.Array:
        slots = _slots(column.flatten(), width) + np.arange(SKETCH_ROWS)[:, None] * width
        shared = ((bits[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8)) & 1).all(axis=0)
        ends = np.cumsum(pc.list_value_length(column).to_numpy().astype(np.int64))
        own = np.append(np.flatnonzero(~shared), len(shared))
        starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
        return pa.array((np.minimum(own[np.searchsorted(own, starts)], ends) - starts).astype(np.int32))

    return arrow_udf(screen, "int")(digests)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the ids of each node, read in order and never held together."""
    node, state = None, None
    row = lambda: pa.RecordBatch.from_pydict({"digest": pa.array([node], pa.binary()), "ends_sha256": pa.array([state.hexdigest()])})
    for batch in batches:
        for digest, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if state is None or digest != node:
                if state is not None:
                    yield row()
                node, state = digest, hashlib.sha256(str(conv_id).encode())
            else:
                state.update(b",%d" % conv_id)
    if state is not None:
        yield row()


def _with_shared_counts(paths: DataFrame) -> DataFrame:
    """One row per conversation and prefix that may be shared, the empty one included, with the counts of its node."""
    rows = paths.select("id", "turns", "shared", F.posexplode(F.arrays_zip("digests", "sizes")).alias("at", "prefix")).filter("at < shared").select(
        "id", "turns", "shared", (F.col("at") + 1).alias("depth"), "prefix.digests", "prefix.sizes"
    ).withColumnsRenamed({"digests": "digest", "sizes": "size"})
    counts = [F.count("*").alias("n_convs"), F.min("id").alias("owner"), F.count_if(F.col("turns") == F.col("depth")).alias("n_ends")]
    root = paths.withColumn("depth", F.lit(0)).agg(*counts)
    every = paths.select("id", "turns", "shared", F.lit(0).alias("depth"), F.lit(b"").alias("digest"), F.lit(0).cast("bigint").alias("size"))
    return rows.join(rows.groupBy("digest").agg(*counts), "digest").unionByName(every.crossJoin(F.broadcast(root)))  # root is one row


def conversation_trie(chats: DataFrame, folder: str, conv_id: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row per node of the trie over conversations, given as an array of (role, text) each.

    ``conv_id`` names the smallest conversation that begins with the node's turns, ``parent_conv_id`` that of the node one
    turn shorter (null for the root, which has no turns). ``n_convs`` counts the conversations that begin so, ``n_children``
    the nodes one turn longer, ``n_leaves`` the nodes without children below it (itself included), ``saved_tokens`` the bytes of text
    that need no second reading below it, and ``ends_sha256`` digests the ids of the conversations that end here.

    Null turns count as none. Rows without an id are left out; rows that share one count as conversations of their own. Without rows there are
    no nodes. ``folder`` (new, on shared storage) holds working tables.
    """
    spark = chats.sparkSession
    (
        chats.filter(F.col(conv_id).isNotNull())
        .select(F.col(conv_id).cast("bigint").alias("conv_id"), arrow_udf(_digests, "digests array<binary>, sizes array<bigint>")(F.col(turns)).alias("path"))
        .select(F.struct("conv_id", F.monotonically_increasing_id().alias("row")).alias("id"), "path.*")
        .write.parquet(f"{folder}/digests")
    )
    digests = spark.read.parquet(f"{folder}/digests")
    bits, width = _sketch(digests, digests.agg(F.sum(F.size("digests"))).first()[0] or 0)
    digests.select(
        "*", F.size("digests").alias("turns"), _possibly_shared(F.col("digests"), bits, width).alias("shared")
    ).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")

    # What a conversation adds to the nodes on its path: every node is counted by its smallest conversation alone.
    path = Window.partitionBy("id")
    down, up = path.orderBy("depth"), path.orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    owned, last = F.col("owner") == F.col("id"), F.col("depth") == F.col("shared")
    leaf = F.when(last, (F.col("turns") > F.col("shared")) | (owned & (F.col("n_convs") == F.col("n_ends"))))
    child = F.when(last, F.col("turns") > F.col("shared")).otherwise(F.lead("owner").over(down) == F.col("id"))
    _with_shared_counts(paths).select(
        "id", "turns", "shared", "depth", "digest", "n_convs", "owner", F.lag("owner").over(down)["conv_id"].alias("parent"),
        child.cast("bigint").alias("child"), F.max(leaf).over(path).cast("bigint").alias("leaf"),
        F.sum(F.when(owned, (F.col("n_convs") - 1) * F.col("size")).otherwise(0)).over(up).alias("saved"),
    ).write.parquet(f"{folder}/steps")
    steps = spark.read.parquet(f"{folder}/steps")

    ends = steps.filter("depth = turns").select("digest", F.col("id.conv_id").alias("conv_id"))
    ends = ends.repartition("digest").sortWithinPartitions("digest", "conv_id").mapInArrow(_hash_ends, "digest binary, ends_sha256 string")
    shared = (
        steps.groupBy("digest", "depth")
        .agg(
            F.min("owner")["conv_id"].alias("conv_id"), F.min("parent").alias("parent_conv_id"), F.min("n_convs").alias("n_convs"),
            F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"),
        )
        .join(ends, "digest", "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_EMPTY)))
    )

    def own(rows: DataFrame, conv: Column, depth: Column, parent: Column) -> DataFrame:
        """Nodes of one conversation alone."""
        one, ends_here = F.lit(1).cast("bigint"), depth == F.col("turns")
        return rows.select(
            depth.alias("depth"), conv.alias("conv_id"), parent.alias("parent_conv_id"), one.alias("n_convs"),
            F.when(ends_here, 0).otherwise(one).alias("n_children"), one.alias("n_leaves"), F.lit(0).cast("bigint").alias("saved_tokens"),
            F.when(ends_here, F.sha2(conv.cast("string"), 256)).otherwise(_EMPTY).alias("ends_sha256"),
        )

    conv = F.col("id.conv_id")
    tails = paths.filter("turns > shared + 1").select("id", "turns", F.explode(F.sequence(F.col("shared") + 2, F.col("turns"))).alias("depth"))
    first = steps.filter("depth = shared and turns > shared")
    nodes = shared.drop("digest").unionByName(own(tails, conv, F.col("depth"), conv)).unionByName(
        own(first, conv, F.col("depth") + 1, F.col("owner.conv_id"))
    )
    return nodes.select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
