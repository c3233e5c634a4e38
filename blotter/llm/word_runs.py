"""Periodic runs: stretches of text in which a sequence of words repeats itself without a break.

The words of a text are compressed by Re-Pair: pairs of neighbours that occur again and again become a symbol of
their own, until no pair repeats. A run crosses the boundary between the two halves of some symbol, so each
symbol is searched once, for runs across that boundary alone, and what it holds is carried to all
places that the symbol stands for. Pieces of one run that several symbols hold merge into the longest.

Only words inside a six-word window that occurs again nearby can be part of a run, which leaves few words to
compress in ordinary prose. All steps are numpy operations over many texts at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from blotter.llm.words import KEEP, Words, blocks, mix, shingle_hashes, words_of

LEAST_WORDS = 12  # shortest run that counts
WINDOW = LEAST_WORDS // 2  # every word of a run lies in such a window that occurs twice in it
SEARCHED_AT_ONCE = 1 << 20

FOUND = "runs array<struct<start:int, length:int, period:int>>, collapsed string"
_RUN = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("period", pa.int32())])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... (sizes[0] of them), starts[1], ..."""
    first = np.cumsum(sizes) - sizes
    return np.repeat(starts - first, sizes) + np.arange(sizes.sum())


def _suspects(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of stretches that hold all runs: each word lies in a window that repeats within the stretch."""
    windows = shingle_hashes(hashes, WINDOW)
    at = np.flatnonzero(text[: len(windows)] == text[WINDOW - 1 :]) if len(windows) else np.zeros(0, dtype=np.int64)
    stretch = text[at]
    while True:
        key = windows[at] ^ mix(stretch.astype(np.uint64), seed=4)
        order = np.argsort(key, kind="stable")
        twin = key[order][1:] == key[order][:-1]
        again = np.zeros(len(at), dtype=bool)
        again[order[1:][twin]] = again[order[:-1][twin]] = True
        at, home = at[again], stretch[again]
        # A stretch ends where the next window neither overlaps nor touches it.
        breaks = np.flatnonzero((np.diff(at) > WINDOW) | (np.diff(home) != 0)) + 1
        starts, ends = at[np.concatenate(([0], breaks))] if len(at) else at, at[np.concatenate((breaks - 1, [-1]))] + WINDOW if len(at) else at
        sizes = np.diff(np.concatenate(([0], breaks, [len(at)]))) if len(at) else np.zeros(0, dtype=np.int64)
        long = ends - starts >= LEAST_WORDS
        at = at[np.repeat(long, sizes)]
        stretch = np.repeat(np.arange(long.sum()), sizes[long])
        if again.all() and long.all():
            return starts, ends


def _join(symbols: np.ndarray, at: np.ndarray, size: np.ndarray, left: np.ndarray, names: np.ndarray) -> tuple[tuple, tuple]:
    """Replace the neighbours at ``left`` and ``left + 1`` by new symbols; also returns those as rows (name, start, boundary, end)."""
    rows = names, at[left], at[left] + size[left], at[left] + size[left] + size[left + 1]
    symbols[left] = names
    size[left] += size[left + 1]
    keep = np.ones(len(symbols), dtype=bool)
    keep[left + 1] = False
    return (symbols[keep], at[keep], size[keep]), rows


def _compress(words: np.ndarray, stretch: np.ndarray) -> np.ndarray:
    """All places of all symbols of the grammar, as columns name, start, boundary, end.

    In each round, a pair that occurs more often than the pairs that overlap it is replaced there. What is left in
    the end is joined two by two. Words of different stretches never form a pair (``stretch`` is -1 between them).
    """
    symbols, at, size = words.astype(np.int64), np.arange(len(words)), np.ones(len(words), dtype=np.int64)
    fresh, found = int(words.max()) + 1, []
    while len(symbols) > 1:
        _, pair, count = np.unique(symbols[:-1] << 32 | symbols[1:], return_inverse=True, return_counts=True)
        # Equally frequent pairs are ranked at random, so that every round replaces a good part of them.
        rank = np.where(count[pair] > 1, count[pair] << 32 | (pair * 0x9E3779B1 & 0xFFFFFFFF), -1)
        # Neighbours of equal rank are one pair repeated, as in "a a a a": of those, every other one is taken.
        first = np.flatnonzero(np.concatenate(([True], rank[1:] != rank[:-1])))
        top = np.concatenate(([-1], rank[first], [-1]))
        peak = (top[1:-1] > top[:-2]) & (top[1:-1] > top[2:])
        if not peak.any():
            break
        lengths = np.diff(np.concatenate((first, [len(rank)])))
        left = _ranges(first[peak], lengths[peak])
        left = left[(left - np.repeat(first[peak], lengths[peak])) % 2 == 0]
        (symbols, at, size), rows = _join(symbols, at, size, left, fresh + pair[left])
        fresh += len(count)
        found.append(np.stack(rows))
    inside = stretch[at] >= 0
    symbols, at, size = symbols[inside], at[inside], size[inside]
    while True:
        home = stretch[at]
        first = np.flatnonzero(np.concatenate(([True], home[1:] != home[:-1])))
        place = np.arange(len(at)) - np.repeat(first, np.diff(np.concatenate((first, [len(at)]))))
        left = np.flatnonzero((place[:-1] % 2 == 0) & (home[:-1] == home[1:]))
        if not len(left):
            return np.concatenate(found, axis=1) if found else np.zeros((4, 0), dtype=np.int64)
        (symbols, at, size), rows = _join(symbols, at, size, left, fresh + np.arange(len(left)))
        fresh += len(left)
        found.append(np.stack(rows))


def _substring_names(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each power of two up to ``longest``: numbers that are equal where that many words are equal."""
    names = [words.astype(np.int64)]
    while 1 << len(names) <= longest:
        half, last = 1 << len(names) - 1, names[-1]
        _, name = np.unique(last[:-half] << 32 | last[half:], return_inverse=True)
        names.append(np.concatenate((name, len(words) + np.arange(half))))
    return names


def _common(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words from ``a`` and ``b`` on (or before them, going ``back``) are equal, for a < b."""
    total, top = np.zeros(len(a), dtype=np.int64), len(names[0])
    for k in reversed(range(len(names))):
        step = 1 << k
        x, y = (a - total - step, b - total - step) if back else (a + total, b + total)
        fits = (x >= 0) & (y + step <= top)
        same = fits & (names[k][np.where(fits, x, 0)] == names[k][np.where(fits, y, 0)])
        total += same * step
    return total


def _crossing(words: np.ndarray, names: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """Runs across the boundary of each symbol, as columns: row of the symbol, start, end (from its start), period."""
    _, start, middle, end = rows
    most = (end - start) // 2
    which, period = np.repeat(np.arange(len(start)), most), _ranges(np.ones(len(most), dtype=np.int64), most)
    found = []
    for shift in (0, 1):  # the words compared lie at the boundary and one period behind it, or before it
        a = middle[which] - shift * period
        b = a + period
        inside = (a >= start[which]) & (b <= end[which])
        a, b, k, q = a[inside], b[inside], which[inside], period[inside]
        # Nothing can be equal around these places unless a word beside them is.
        near = (words[a] == words[b]) | (words[a - 1] == words[b - 1])
        a, b, k, q = a[near], b[near], k[near], q[near]
        before = np.minimum(_common(names, a, b, back=True), a - start[k])
        behind = np.minimum(_common(names, a, b), end[k] - b)
        long = (before + behind >= q) & (before + behind + q >= LEAST_WORDS)
        found.append(np.stack((k, a - before - start[k], b + behind - start[k], q))[:, long])
    return np.concatenate(found, axis=1)


def _shortest_periods(where: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """One of equal stretches each: a run that also repeats after twice its period is one run."""
    order = np.lexsort((period, end, start, where))
    w, s, e = where[order], start[order], end[order]
    return order[np.concatenate(([True], (w[1:] != w[:-1]) | (s[1:] != s[:-1]) | (e[1:] != e[:-1])))[: len(order)]]


def find_runs(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every run among words given by their hashes and ascending text numbers, in order of start and period."""
    starts, ends = _suspects(hashes, text)
    if not len(starts):
        return starts, ends, ends
    # The stretches side by side, with a word that occurs nowhere else before and behind each.
    sizes = ends - starts
    origin = _ranges(starts - 1, sizes + 1)
    stretch = np.repeat(np.arange(len(starts)), sizes + 1)
    firsts = np.cumsum(sizes + 1) - sizes - 1
    stretch[firsts] = -1
    _, words = np.unique(hashes[origin], return_inverse=True)
    words[firsts] = len(words) + np.arange(len(firsts))
    words, stretch = np.append(words, len(words) + len(firsts)), np.append(stretch, -1)

    places = _compress(words, stretch)
    places = places[:, places[3] - places[1] >= LEAST_WORDS]
    places = places[:, np.argsort(places[0], kind="stable")]
    first = np.flatnonzero(np.concatenate(([True], places[0, 1:] != places[0, :-1]))[: places.shape[1]])
    times = np.diff(np.append(first, places.shape[1]))
    names = _substring_names(words, int(sizes.max()))
    parts, work = [], np.cumsum(places[3, first] - places[1, first]) // SEARCHED_AT_ONCE
    for part in np.split(np.arange(len(first)), np.flatnonzero(np.diff(work)) + 1):
        k, start, end, period = _crossing(words, names, places[:, first[part]])
        kept = _shortest_periods(k, start, end, period)
        k, start, end, period = part[k[kept]], start[kept], end[kept], period[kept]
        shift = places[1, _ranges(first[k], times[k])]
        start, end, period = (np.repeat(v, times[k]) for v in (start, end, period))
        start, end = start + shift, end + shift
        whole = (words[start - 1] != words[start - 1 + period]) & (words[end] != words[end - period])
        parts.append(np.stack((start, end, period))[:, whole])
    start, end, period = np.concatenate(parts, axis=1)
    kept = _shortest_periods(np.zeros_like(start), start, end, period)
    start, end, period = start[kept], end[kept], period[kept]
    order = np.lexsort((period, origin[start]))
    return origin[start][order], (origin[start] + end - start)[order], period[order]


def _collapse(words: Words, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> pa.Array:
    """The texts with one period left of each run, and one blank between words."""
    edges = np.zeros(len(words.starts) + 1, dtype=np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, end, -1)
    kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
    follows = np.zeros(len(kept), dtype=np.int64)
    follows[1:] = words.text[kept][1:] == words.text[kept][:-1]
    marks = np.zeros(len(words.data) + 1, dtype=np.int8)
    marks[words.ends[kept]] -= 1
    np.add.at(marks, words.starts[kept] - follows, 1)  # with the blank before it
    chosen = np.cumsum(marks[:-1], dtype=np.int8) > 0
    offsets = np.concatenate(([0], np.cumsum(chosen)))[np.minimum(words.text_starts, len(words.data))].astype(np.int32)
    return pa.StringArray.from_buffers(words.count, pa.py_buffer(offsets), pa.py_buffer(words.data[chosen]))


def _search(texts: list[str]) -> pa.Array:
    words = words_of(texts, KEEP)
    start, end, period = find_runs(words.hashes(), words.text)
    first = words.first_words()
    offsets = np.searchsorted(start, first).astype(np.int32)
    runs = pa.StructArray.from_arrays(
        [pa.array(v.astype(np.int32)) for v in (start - first[words.text[start]], end - start, period)], fields=list(_RUN)
    )
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(offsets), runs), _collapse(words, start, end, period)], ["runs", "collapsed"]
    )


def word_runs(text: Column) -> Column:
    """``runs``, each with its first word (from 0), number of words and period, and the ``collapsed`` text.

    Words stand between ASCII white space. A run is a stretch of at least twelve words that repeats itself
    after ``period`` words (the fewest possible), at least twice, and that no neighbouring word continues. Runs may
    overlap; they are in order of start and period. In the collapsed text, words that some run holds behind its first period are
    left out, and one blank stands between words. Null and empty texts have no runs and an empty collapsed text.
    """
    return arrow_udf(lambda texts: pa.concat_arrays([_search(b) for b in blocks(texts)] or [_search([])]), FOUND)(text)


def run_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: number of runs, the longest one (first of equal ones), and digests of all runs and of the collapsed text."""
    found = docs.select(F.col(doc_id), word_runs(F.col(text)).alias("found")).select(doc_id, "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    start, length, period = -F.col("best.before"), F.col("best.length"), -F.col("best.shorter")
    return found.withColumn("best", longest).select(
        doc_id, F.size("runs").cast("bigint").alias("n_runs"),
        start.cast("bigint").alias("start"), length.cast("bigint").alias("length"), period.cast("bigint").alias("period"),
        F.floor(1000 * length.cast("bigint") / period).cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
