"""Rule-based quality filter: how much of a text repeats itself.

For several n-gram lengths, words are hashed and windows compared in numpy; a text is judged by the
share of its characters that lie inside duplicated windows and duplicated lines. Junk such as one
word repeated, or a paragraph pasted over and over, is covered almost wholly, prose hardly at all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from blotter.llm.words import KEEP, Words, blocks, shingle_hashes, words_of

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Largest share of a text's characters inside windows of so many words that repeat an earlier one.
MAX_WINDOW_SHARE = {5: 0.15, 7: 0.13, 10: 0.10}
MAX_LINE_SHARE = 0.20  # and inside lines that repeat an earlier line

BLANKS = " \t\n\r\x0b\x0c"
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))

MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "line_share double, window_share array<double>, base_failed boolean, kept boolean"
)


def repeated_words(words: Words, hashes: np.ndarray, n: int, first: bool) -> np.ndarray:
    """For each word, whether it lies in a window of ``n`` words that its text holds more than once.
    Without ``first``, a window's first occurrence does not count: only what repeats earlier text does."""
    covered = np.zeros(len(hashes) + 1, dtype=np.int64)
    if len(hashes) >= n:
        whole = np.flatnonzero(words.text[: len(hashes) - n + 1] == words.text[n - 1 :])
        keys = shingle_hashes(hashes, n)[whole] + words.text[whole].astype(np.uint64) * np.uint64(0xA0761D6478BD642F)
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        repeats = np.concatenate(([False], same))
        found = whole[order[repeats | np.concatenate((same, [False]))] if first else order[repeats]]
        np.add.at(covered, found, 1)
        np.add.at(covered, found + n, -1)
    return np.cumsum(covered)[:-1] > 0


def _lines(text: str) -> tuple[int, int]:
    """Lines equal to an earlier one, and their characters."""
    seen: set[str] = set()
    count = chars = 0
    for line in text.split("\n"):
        if line in seen:
            count, chars = count + 1, chars + len(line)
        elif line.strip(BLANKS):
            seen.add(line)
    return count, chars


def _measure(texts: list[str]) -> pa.StructArray:
    words = words_of(texts, KEEP)
    hashes = words.hashes()
    begins = np.zeros(len(words.data) + 1, dtype=np.int64)  # characters begun before each byte
    np.cumsum((words.data & 0xC0) != 0x80, out=begins[1:])
    lengths = begins[words.ends] - begins[words.starts]
    symbols = np.concatenate(([0], np.cumsum(_SYMBOL[words.data])))
    edges = np.minimum(words.text_starts, len(words.data))
    n_words = np.bincount(words.text, minlength=words.count)
    chars = words.per_text(lengths)
    repeats = words.per_text(repeated_words(words, hashes, 3, first=True))
    shares = np.stack([words.per_text(lengths * repeated_words(words, hashes, n, first=False)) for n in MAX_WINDOW_SHARE], axis=1)
    shares = shares / np.maximum(chars, 1)[:, None]
    lines = np.array([_lines(t) for t in texts], dtype=np.int64).reshape(-1, 2)
    line_share = lines[:, 1] / np.maximum([len(t) for t in texts], 1)
    failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n_words)
    kept = ~failed & (line_share <= MAX_LINE_SHARE) & (shares <= list(MAX_WINDOW_SHARE.values())).all(axis=1)
    columns = [
        n_words, chars, symbols[edges[1:]] - symbols[edges[:-1]], lines[:, 0], repeats, line_share,
        pa.FixedSizeListArray.from_arrays(pa.array(shares.ravel()), len(MAX_WINDOW_SHARE)).cast(pa.list_(pa.float64())),
        failed, kept,
    ]
    names = [part.split()[0] for part in MEASURES.split(", ")]
    return pa.StructArray.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)


def _measures(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays([_measure(block) for block in blocks(texts)])


def repetition_measures(text: Column) -> Column:
    """Word, symbol and repetition measures of a text, and the verdict, as one struct.

    ``kept`` is false for texts of fewer than 50 words, for those with over half their words in
    repeated 3-word windows (``base_failed``), and for those whose duplicated windows or lines hold
    more characters than the limits above. A null text counts as empty, so it is not kept.
    """
    return arrow_udf(_measures, MEASURES)(text)


def quality_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its measures and verdict."""
    return docs.select(F.col(doc_id), repetition_measures(F.col(text)).alias("m")).select(doc_id, "m.*")


def keep_good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with all their columns."""
    return docs.filter(repetition_measures(F.col(text))["kept"])
