"""Toxicity by a learned lexicon, its misspellings, and the words around each find.

Terms that mark toxic texts are learned from labelled examples and kept in a trie. Intersecting the trie with
Levenshtein automata gives one automaton that reads each word once and finds terms also with one letter missing, added,
replaced or swapped. A window around each find tells abuse from quotation. A logistic curve over what was found becomes the score.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from blotter.llm.labelled import Curve, fit_curve, held_out, training_sample
from blotter.llm.words import LOWER, blocks, shingle_hashes, words_of

SAMPLE_ROWS = 2000  # labelled texts per class that the model is fitted on, at most
THRESHOLD = 0.5
MAX_TERMS = 200
STEM_LETTERS = range(4, 9)  # a term may also be the beginning of many words
LEAST_EVIDENCE = 20.0  # log-likelihood ratio from which a term is held to mark toxic texts
LEAST_MISSPELLED = 5  # letters from which a whole word is also found misspelled
MISSPELLED = 0.8  # what a misspelled term counts for, against a right one

END = "$"  # closes a term that is a whole word; others are beginnings of words

WINDOW = 60  # characters looked at on both sides of a find
QUOTED, DIRECTED = 0.2, 1.5  # what a quoted or reported term counts for, and one said to somebody
_OPEN_QUOTE = re.compile(r"""(?:^|[\s(:,])["'“„«‘][^"“”„«»]*$""")
_CLOSE_QUOTE = re.compile(r"""^[^"“”„«»]*["'“”»’](?!\w)""")
_REPORTED = re.compile(r"\b(?:said|says|called|wrote|word|term|insult|slur|quoted?|sagte|nannte|wort|dit|mot|dijo|palabra)\b[^.!?]*$", re.I)
_SOMEBODY = re.compile(r"\b(?:you|your|you're|du|dein|ihr|tu|toi|vous|usted|eres)\b", re.I)


@cache
def _letters() -> np.ndarray:
    """Lower-case form of each character of a word; 0 for characters between words. Letters and digits form words."""
    lower = np.zeros(0x110000, dtype=np.uint32)
    for k in range(0x30000):  # beyond, there are no letters with a lower case of their own
        c = chr(k)
        if c.isalnum():
            lower[k] = ord(c.lower()) if len(c.lower()) == 1 else k
    return lower


@dataclass(frozen=True)
class Lexicon:
    """``table[state * classes + kind[letter]]`` is the next state; state 0 finds nothing any more, state 1 is the start.

    ``found[state]`` is 0, or k + 1 where term k is found misspelled, or k + 1 + the number of terms where it is right.
    """

    terms: tuple[str, ...]
    alphabet: np.ndarray
    table: np.ndarray
    found: np.ndarray

    def scan(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word, the term found in it (or -1), and whether it is spelled right."""
        points = _letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
        edges = np.diff((points != 0).astype(np.int8), prepend=0, append=0)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        classes = len(self.alphabet) + 2
        place = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1) if len(self.alphabet) else np.zeros(len(points), dtype=np.int64)
        kind = np.where(self.alphabet[place] == points, place + 1, 0) if len(self.alphabet) else place
        kind = np.append(kind, 0)
        best, lanes, state, at = np.zeros(len(starts), dtype=np.int32), np.arange(len(starts)), np.ones(len(starts), dtype=np.int32), starts
        while len(lanes):
            over = at == ends[lanes]
            state = self.table[state * classes + np.where(over, classes - 1, kind[at])]
            best[lanes] = np.maximum(best[lanes], self.found[state])
            on = (state != 0) & ~over
            lanes, state, at = lanes[on], state[on], at[on] + 1
        return starts, ends, (best - 1) % max(len(self.terms), 1) * (best > 0) - (best == 0), best > len(self.terms)


def build_lexicon(terms: Sequence[str]) -> Lexicon:
    """The trie of the terms intersected with the automata of their misspellings, made deterministic.

    The first letter of a misspelled word must be right, and the word long enough; beginnings of words are found as they are.
    """
    terms = tuple(dict.fromkeys(terms))
    children: list[dict[str, int]] = [{}]
    term_at: dict[int, int] = {}
    loose: set[int] = set()  # nodes on the way to a term that may be misspelled
    for k, term in enumerate(terms):
        node, path = 0, []
        for letter in term:
            node = children[node].setdefault(letter, len(children))
            if node == len(children):
                children.append({})
            path.append(node)
        term_at[node] = k
        if term.endswith(END) and len(term) > LEAST_MISSPELLED:
            loose.update(path)
    alphabet = sorted({c for term in terms for c in term} - {END})

    def step(states: frozenset, letter: str | None) -> frozenset:
        """States are (node, whether an edit was used, letter that a swap still needs)."""
        moved = set()
        for node, edited, awaited in states:
            below = children[node]
            if awaited:
                if letter == awaited:
                    moved.add((node, True, ""))
                continue
            if letter in below:
                moved.add((below[letter], edited, ""))
            if edited or node not in loose:
                continue
            if letter != END:
                moved.add((node, True, ""))  # a letter too many
            for other, after in below.items():
                if other == END or after not in loose:
                    continue
                if letter not in (other, END):
                    moved.add((after, True, ""))  # another letter
                beyond = children[after].get(letter)
                if beyond in loose:
                    moved.add((beyond, True, ""))  # a letter missing
                    if letter not in (other, END):
                        moved.add((beyond, True, other))  # two letters swapped
        return frozenset(moved)

    def value(states: frozenset) -> int:
        return max((term_at[n] + 1 + (0 if edited else len(terms)) for n, edited, awaited in states
                    if n in term_at and not awaited and (not edited or n in loose)), default=0)

    start = frozenset({(0, False, "")})
    numbers, queue, rows = {frozenset(): 0, start: 1}, [frozenset(), start], []
    for states in queue:
        row = []
        for letter in (None, *alphabet, END):
            target = step(states, letter)
            if target not in numbers:
                numbers[target] = len(numbers)
                queue.append(target)
            row.append(numbers[target])
        rows.append(row)
    return Lexicon(
        terms, np.array([ord(c) for c in alphabet], dtype=np.uint32), np.array(rows, dtype=np.int32).ravel(),
        np.array([value(s) for s in queue], dtype=np.int32),
    )


def context_factor(text: str, start: int, end: int) -> float:
    """What a find counts for, by the characters around it: less in a quotation or report, more if said to somebody."""
    before, behind = text[max(0, start - WINDOW) : start], text[end : end + WINDOW]
    if (_OPEN_QUOTE.search(before) and _CLOSE_QUOTE.search(behind)) or _REPORTED.search(before):
        return QUOTED
    return DIRECTED if _SOMEBODY.search(before) or _SOMEBODY.search(behind) else 1.0


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray  # of each term; 0 for harmless words that look like a misspelled term
    curve: Curve = field(default_factory=lambda: fit_curve(np.zeros((0, 3)), np.zeros(0), [0, 0]))

    def features(self, texts: Sequence[str]) -> np.ndarray:
        """How much was found in each text, and how densely."""
        together = "\n".join(texts)
        starts, ends, term, right = self.lexicon.scan(together)
        firsts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        home = np.searchsorted(firsts, starts, side="right") - 1
        total = np.zeros(len(texts))
        for k in np.flatnonzero(term >= 0):
            if weight := self.weights[term[k]] * (1.0 if right[k] else MISSPELLED):
                text, at = texts[home[k]], firsts[home[k]]
                total[home[k]] += weight * context_factor(text, int(starts[k] - at), int(ends[k] - at))
        dense = 100 * total / (np.bincount(home, minlength=len(texts)) + 20)
        much, dense = np.log1p(total), np.log1p(dense)
        return np.column_stack((much, dense, much * dense))

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        return self.curve.probability(self.features(texts))


def _terms_of(texts: pa.Array) -> pa.Array:
    """The whole words and beginnings of words of each text, and a number that near copies mostly share."""
    found, groups = [], []
    for text in (t.as_py() for t in texts):
        words = {w.lower() for w in re.findall(r"[^\W_]+", text)}
        found.append(sorted({w + END for w in words if len(w) > 2} | {w[:k] for w in words for k in STEM_LETTERS if len(w) >= k}))
        hashes = words_of([text], LOWER).hashes()
        groups.append(int((shingle_hashes(hashes, min(5, len(hashes))).min() if len(hashes) else 0) >> np.uint64(1)))
    return pa.StructArray.from_arrays([pa.array(found, pa.list_(pa.string())), pa.array(groups, pa.int64())], ["terms", "group"])


def _evidence(toxic: int, clean: int, all_toxic: int, all_clean: int) -> float:
    """Log-likelihood ratio of the term's texts being toxic more often than others."""
    total, share = 0.0, (toxic + clean) / (all_toxic + all_clean)
    for seen, every in ((toxic, all_toxic), (clean, all_clean)):
        for part, expected in ((seen, every * share), (every - seen, every * (1 - share))):
            total += 2 * part * np.log(part / expected) if part else 0.0
    return total


def _choose(counts: list[tuple[str, int, int]], all_toxic: int, all_clean: int) -> dict[str, float]:
    """The most telling terms with their weights; of terms that begin alike, the best one alone."""
    ranked = sorted(((_evidence(t, c, all_toxic, all_clean), len(term), term, t, c) for term, t, c in counts), reverse=True)
    chosen: dict[str, float] = {}
    for evidence, _, term, toxic, clean in ranked:
        if evidence < LEAST_EVIDENCE or len(chosen) == MAX_TERMS:
            break
        if not any(term.startswith(other) or other.startswith(term) for other in chosen):
            odds = np.log((toxic + 0.5) / (all_toxic + 1)) - np.log((clean + 0.5) / (all_clean + 1))
            chosen[term] = float(min(odds, 6.0))
    return chosen


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, folder: str, sample_rows: int = SAMPLE_ROWS,
    doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
) -> ToxicityModel:
    """Learn lexicon and curve from at most ``sample_rows`` labelled texts per class, none of them held out.

    Terms are counted by Spark, one text of a group of near copies alone; what reaches the driver are the telling terms and the features
    of the sampled texts. ``folder`` (new, on shared storage) holds working tables.
    """
    spark = docs.sparkSession
    sample, sizes = training_sample(docs, labels, label, sample_rows, doc_id, text)
    sample.write.parquet(f"{folder}/sample")
    sample = spark.read.parquet(f"{folder}/sample")
    terms = arrow_udf(_terms_of, "terms array<string>, group bigint")("text")
    sample.select("label", terms.alias("t")).select("label", "t.*").dropDuplicates(["group"]).write.parquet(f"{folder}/terms")
    listed = spark.read.parquet(f"{folder}/terms")
    seen = {r["label"]: r["rows"] for r in listed.groupBy("label").agg(F.count("*").alias("rows")).collect()}
    toxic, clean = seen.get(1, 0), seen.get(0, 0)
    counts = listed.select("label", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean")
    )
    telling = counts.filter((F.col("toxic") >= 3) & (F.col("toxic") * max(clean, 1) > 2 * F.col("clean") * toxic))
    # Terms in many toxic texts come first: a term needs them to be telling at all.
    rows = telling.orderBy(F.desc(F.col("toxic") - F.col("clean") * toxic / max(clean, 1)), "term").limit(100 * MAX_TERMS).collect()
    chosen = _choose([tuple(r) for r in rows], toxic, clean)

    # Ordinary words that look like a misspelled term are learned as harmless.
    lexicon = build_lexicon(list(chosen))

    def looks_misspelled(words: pa.Array) -> pa.Array:
        _, _, term, right = lexicon.scan("\n".join(w[: -len(END)] for w in words.to_pylist()))
        return pa.array((term >= 0) & ~right)

    usual = counts.filter(F.endswith("term", F.lit(END)) & (F.col("clean") >= 2) & (F.col("clean") * max(toxic, 1) >= F.col("toxic") * clean / 2))
    alike = usual.filter(arrow_udf(looks_misspelled, "boolean")("term")).orderBy(F.desc("clean"), "term").limit(10 * MAX_TERMS).collect()
    harmless = [r["term"] for r in alike]
    model = ToxicityModel(build_lexicon(harmless + list(chosen)), np.array([0.0] * len(harmless) + list(chosen.values())))

    features = arrow_udf(lambda texts: pa.array([list(f) for b in blocks(texts) for f in model.features(b)], pa.list_(pa.float64())), "array<double>")
    known = sample.select("label", features("text").alias("features")).collect()  # 2 * sample_rows rows at most
    x = np.array([r["features"] for r in known], dtype=float).reshape(-1, 3)
    order = np.lexsort(x.T)  # rows arrive in any order; sums should not depend on it
    return ToxicityModel(model.lexicon, model.weights, fit_curve(x[order], np.array([r["label"] for r in known])[order] if known else np.zeros(0), sizes))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score of every document's whole text (null counts as empty), and the class it predicts."""

    def score(texts: pa.Array) -> pa.Array:
        found = [model.scores(block) for block in blocks(texts)]
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    return docs.select(
        F.col(doc_id), held_out(F.col(doc_id)).alias("held_out"), arrow_udf(score, "double")(F.col(text)).alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
