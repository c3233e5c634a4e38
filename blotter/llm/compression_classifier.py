"""Text quality by compression: a text is like the examples that help to compress it.

One zstandard dictionary is built from texts labelled good and one from texts labelled bad. Every text
is compressed with both, in short pieces, so that a dictionary matters more than what the text repeats of itself. The difference
of the two sizes, relative to the text's own size, says which examples it resembles. A logistic curve, fitted on labelled
texts that built no dictionary, turns it into a probability.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from blotter.llm.labelled import Curve, fit_curve, held_out, training_sample
from blotter.llm.words import blocks

SAMPLE_ROWS = 2000  # labelled texts per class that the model is fitted on, at most
DICTIONARY_BYTES = 112 << 10
EXAMPLE_BYTES = 2000  # examples are cut for the dictionaries
PIECE_BYTES = 500  # texts are cut for compression
THRESHOLD = 0.3

_COMPRESSORS: dict[int, tuple] = {}


def _cut(text: bytes, size: int) -> list[bytes]:
    return [text[i : i + size] for i in range(0, len(text), size)]


def _dictionary(texts: Sequence[bytes]) -> bytes:
    pieces = [piece for t in texts for piece in _cut(t, EXAMPLE_BYTES)]
    size = max(1024, min(DICTIONARY_BYTES, sum(map(len, pieces)) // 4))
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:  # too few examples to choose from: the examples are the dictionary
        return b"".join(pieces)[:size]


@dataclass(frozen=True)
class CompressionModel:
    good: bytes
    bad: bytes
    curve: Curve

    def differences(self, texts: Sequence[bytes]) -> np.ndarray:
        """Bytes that the good examples save against the bad ones, per byte of each text."""
        key = hash((self.good, self.bad))
        if key not in _COMPRESSORS:
            _COMPRESSORS[key] = tuple(
                zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d)) for d in (self.good, self.bad)
            )
        good, bad = _COMPRESSORS[key]
        saved = [sum(len(bad.compress(piece)) - len(good.compress(piece)) for piece in _cut(t, PIECE_BYTES)) for t in texts]
        return np.array(saved, dtype=float) / np.array([len(t) + 1 for t in texts], dtype=float)

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Probability of the good class for each text, the empty one included."""
        return self.curve.probability(self.differences(texts)[:, None])


def fit(texts: Sequence[str], good: Sequence[bool]) -> CompressionModel:
    """Fit on labelled texts: even rows build the dictionaries, odd rows the curve.

    The curve gives the probability as if good and bad texts were equally common, so it does not depend on how many of each
    were labelled. With no or only one class among them, every text gets the share of good ones (half without any).
    """
    data = [t.encode("utf-8", "surrogatepass") for t in texts]
    labels = np.array(good, dtype=bool)
    halves = np.zeros(len(data), dtype=bool)
    for label in (False, True):
        halves[np.flatnonzero(labels == label)[1::2]] = True
    built = [_dictionary([data[k] for k in np.flatnonzero(~halves & (labels == label))]) for label in (True, False)]
    rows = np.flatnonzero(halves)
    model = CompressionModel(*built, fit_curve(np.zeros((0, 1)), np.zeros(0), [int((~labels).sum()), int(labels.sum())]))
    if len(set(labels[rows])) < 2:
        return model
    return CompressionModel(*built, fit_curve(model.differences([data[k] for k in rows])[:, None], labels[rows], [1, 1]))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
    doc_id: str = "doc_id", text: str = "text", label: str = "quality",
) -> CompressionModel:
    """Fit on at most ``sample_rows`` labelled texts per class, drawn by hash, none of them held out.

    Only this bounded sample reaches the driver. Rows with a null id, label or text are not used.
    """
    sample, _ = training_sample(docs, labels, label, sample_rows, doc_id, text)
    rows = sorted(sample.collect(), key=lambda r: (zlib.crc32(str(r["id"]).encode()), r["id"]))
    return fit([r["text"] for r in rows], [r["label"] == 1 for r in rows])


def quality_scores(docs: DataFrame, model: CompressionModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score of every document's whole text (null counts as empty), and the class it predicts."""

    def score(texts: pa.Array) -> pa.Array:
        found = [model.scores([t.encode("utf-8", "surrogatepass") for t in block]) for block in blocks(texts)]
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    scores = arrow_udf(score, "double")(F.col(text))
    return docs.select(F.col(doc_id), held_out(F.col(doc_id)).alias("held_out"), scores.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
