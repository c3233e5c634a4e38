"""Periodic runs and the conversation trie against plain loops over made-up rows."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from blotter.llm import conversation_trie
from blotter.llm.word_runs import LEAST_WORDS, run_report, word_runs

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            whole = words[i : j + q]
            if len(whole) >= max(LEAST_WORDS, 2 * q) and not any(whole[p:] == whole[:-p] for p in range(1, q)):
                found.append((i, len(whole), q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def repetitive_text(draw):
    words = []
    while len(words) < draw.randrange(5, 120):
        words += [str(draw.randrange(draw.choice([1, 2, 3, 50]))) for _ in range(draw.randrange(1, 25))] * draw.randrange(1, 6)
        words = words[: len(words) - draw.randrange(3)]
    return draw.choice([" ", "\n  ", "\t"]).join(words)


def fibonacci_text(n):
    a, b = "a", "a b"
    while len(b) < n:
        a, b = b, f"{b} {a}"
    return b


def test_runs_match_plain_loops(spark):
    draw = random.Random(3)
    texts = [repetitive_text(draw) for _ in range(400)] + [None, "", " \n ", "é " * 13, "x " * 11, "x " * 5000, fibonacci_text(900)]
    rows = [(k, text, "clash") for k, text in enumerate(texts)] + [(3, texts[3], "again"), (None, "b " * 12, "no id")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    expected = []
    for doc_id, text, _ in rows:
        words = (text or "").split()
        runs = plain_runs(words)
        best = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None, None, None)
        milli = 1000 * best[1] // best[2] if runs else None
        lines = "".join("%d,%d,%d\n" % r for r in runs)
        expected.append((doc_id, len(runs), *best, milli, sha(lines), sha(plain_collapse(words, runs))))
    assert sum(r[1] > 0 for r in expected) > 100
    assert sorted(map(tuple, run_report(docs).collect()), key=repr) == sorted(expected, key=repr)
    assert run_report(docs.limit(0)).count() == 0


def test_runs_of_a_long_text(spark):
    passage = [f"w{k}" for k in range(20_000)]
    docs = spark.createDataFrame([(" ".join(["start", *passage * 3, "w0", "end"]),)], "text string")
    found = docs.select(word_runs(docs["text"]).alias("f")).select("f.*").first()
    assert [tuple(r) for r in found["runs"]] == [(1, 60_001, 20_000)]
    assert found["collapsed"] == " ".join(["start", *passage, "end"])


def plain_trie(chats):
    """Nodes by their turns, from (id, turns) pairs."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in chats:
        for d in range(len(turns) + 1):
            members[turns[:d]].append((conv, len(turns)))
            if d:
                children[turns[: d - 1]].add(turns[:d])
    leaves, saved, nodes = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + ((len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(c) for c, n in sorted(members[node]) if n == len(node))
        nodes.append((
            min(members[node])[0], len(node), min(members[node[:-1]])[0] if node else None, len(members[node]), len(below),
            leaves[node], saved[node], sha(ends),
        ))
    return nodes


@pytest.mark.parametrize("width", [conversation_trie.MAX_WIDTH, conversation_trie.BLOCK])
def test_trie_matches_plain_loops(spark, work, monkeypatch, width):
    """Also with a sketch so narrow that it takes many prefixes for shared ones."""
    monkeypatch.setattr(conversation_trie, "MAX_WIDTH", width)
    draw = random.Random(9)
    turn = lambda: (draw.choice(["user", "assistant", ""]), draw.choice(["hi", "é", "", "yes"]))
    chats = [(k, tuple(turn() for _ in range(draw.randrange(6)))) for k in range(300)]
    chats += [(k, chats[7][1] + (("user", "same"),) * 40) for k in range(300, 330)] + [(500, ()), (5, (("user", "twice"),)), (-4, (("user", "hi"),))]
    rows = [(conv, list(turns), "clash", 1) for conv, turns in chats] + [(None, [("user", "no id")], "", 1), (501, None, "", 1)]
    table = spark.createDataFrame(rows, "conv_id bigint, turns array<struct<role:string, text:string>>, id string, depth int")
    found = conversation_trie.conversation_trie(table.repartition(5), work).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(plain_trie([*chats, (501, ())]), key=repr)
    assert conversation_trie.conversation_trie(table.limit(0), f"{work}-empty").count() == 0


def test_turns_are_gathered_in_order(spark):
    # Made-up chat turns with nulls, a tie and a repeated row.
    rows = [(1, 2, "user", "c"), (1, None, None, "first"), (1, 2, "user", "b"), (1, 2, "user", "b"), (2, 0, "user", None)]
    found = conversation_trie.gather_turns(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in found} == {
        1: [("", "first"), ("user", "b"), ("user", "b"), ("user", "c")], 2: [("user", "")],
    }


def test_sketch_never_counts_too_few():
    """Every digest that occurs twice has its bit set in all rows of the merged sketch."""
    import pyarrow as pa

    digests = [hashlib.blake2b(b"%d" % (k % 3000), digest_size=16).digest() for k in range(5000)]
    batch = lambda part: pa.RecordBatch.from_pydict({"digests": pa.array([part], pa.list_(pa.binary()))})
    width = conversation_trie.BLOCK
    count = conversation_trie._partial_counts(width)
    parts = [*count(iter([batch(digests[:2500])])), *count(iter([batch(digests[2500:])]))]
    bits = np.zeros(conversation_trie.SKETCH_ROWS * width // 8, dtype=np.uint8)
    for merged in conversation_trie._merge_counts(iter(parts)):
        for row in merged.to_pylist():
            bits[row["block"] * width // 8 : (row["block"] + 1) * width // 8] = np.frombuffer(row["bits"], dtype=np.uint8)
    slots = conversation_trie._slots(pa.array(digests), width) + np.arange(conversation_trie.SKETCH_ROWS)[:, None] * width
    shared = np.unpackbits(bits)[slots].all(axis=0)
    repeated = np.array([k % 3000 < 2000 for k in range(5000)])
    assert shared[repeated].all() and shared[~repeated].mean() < 0.01
