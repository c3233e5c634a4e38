"""Chat turns rendered as one training text that can be parsed back.

Template: ``<<SYS>> text <</SYS>>`` for the system, ``[INST] text [/INST]`` for the user,
``text </s>`` for the assistant, and ``[ROLE name] text [/ROLE]`` for any other role. A text that
holds such a mark could be read as a turn of its own. So each rendering is parsed again and compared
with its source; turns that come back different are escaped, so that all are identical.
"""

from __future__ import annotations

import re
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

Turn = tuple[str, str]  # role, text

_MARKS = {"system": ("<<SYS>> ", " <</SYS>>"), "user": ("[INST] ", " [/INST]"), "assistant": ("", " </s>")}
_OTHER = re.compile(r"\[ROLE ([^\]]*)\] ")
_OTHER_END = " [/ROLE]"
# A mark inside a text gets one more backslash behind its first character than it had.
_INSIDE = re.compile(r"([\[<])(\\*)(/?INST\]|</?SYS>>|/s>|ROLE |/ROLE\])")

FORMATTED = "formatted string, loss_spans array<struct<start:int, end:int>>"
TURNS = "array<struct<role:string, text:string>>"


def escape(text: str) -> str:
    return _INSIDE.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    return _INSIDE.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def _join(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """Turns with their texts as given; the spans are those of assistant texts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        begin, end = _MARKS.get(role) or (f"[ROLE {quote(role, safe='')}] ", _OTHER_END)
        if role == "assistant":
            spans.append((at, at + len(text)))
        parts += (begin, text, end)
        at += len(begin) + len(text) + len(end)
    return "".join(parts), spans


def parse(formatted: str) -> list[Turn]:
    """The turns of a rendered conversation. Text that no turn closes raises ``ValueError``."""
    turns, at = [], 0
    while at < len(formatted):
        if other := _OTHER.match(formatted, at):
            role, at, close = unquote(other[1]), other.end(), _OTHER_END
        else:
            role = next(r for r, (begin, _) in _MARKS.items() if formatted.startswith(begin, at))
            at, close = at + len(_MARKS[role][0]), _MARKS[role][1]
        end = formatted.find(close, at)
        if end < 0:
            raise ValueError(f"a {role} turn is not closed")
        turns.append((role, unescape(formatted[at:end])))
        at = end + len(close)
    return turns


def _survives(turn: Turn) -> bool:
    """Whether a turn comes back as it is. That does not depend on its neighbours: it ends at the first mark that closes it."""
    try:
        return parse(_join([turn])[0]) == [turn]
    except ValueError:
        return False


def render(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The rendered conversation and the character spans of its assistant texts.

    Texts stay as they are unless parsing gives other turns than the source; those are escaped. If the
    whole conversation then still came back different, this would raise.
    """
    texts = [escape(text) if _INSIDE.search(text) and not _survives((role, text)) else text for role, text in turns]
    formatted, spans = _join([(role, text) for (role, _), text in zip(turns, texts)])
    if parse(formatted) != turns:
        raise ValueError("a conversation does not survive the round trip")
    return formatted, spans


def _render(turns: pa.Array) -> pa.Array:
    rendered = [render([(t["role"], t["text"]) for t in each]) for each in turns.to_pylist()]
    spans = [[{"start": a, "end": b} for a, b in found] for _, found in rendered]
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return pa.StructArray.from_arrays(
        [pa.array([text for text, _ in rendered], pa.string()), pa.array(spans, kind)], ["formatted", "loss_spans"]
    )


def _parse(formatted: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    return pa.array([[{"role": r, "text": t} for r, t in parse(x)] for x in formatted.to_pylist()], kind)


def _masked(formatted: pa.Array, spans: pa.Array) -> pa.Array:
    rows = zip(formatted.to_pylist(), spans.to_pylist())
    return pa.array(["".join(unescape(x[s["start"] : s["end"]]) for s in found) for x, found in rows], pa.string())


def format_chats(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its id, the rendered text and the spans on which the loss is taken.

    Turns are in order of ``turn`` (null first), equal ones by role and text; repeated rows stay. Null
    roles and texts count as empty strings.
    """
    row = F.struct(F.col(turn).alias("turn"), *(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))))
    return (
        turns.groupBy(F.col(conv_id).alias("conv_id"))
        .agg(F.sort_array(F.collect_list(row)).alias("turns"))
        .select("conv_id", arrow_udf(_render, FORMATTED)("turns").alias("chat"))
        .select("conv_id", "chat.*")
    )


def parse_chats(formatted: Column) -> Column:
    """The turns of a rendered conversation, as an array of (role, text)."""
    return arrow_udf(_parse, TURNS)(formatted)


def chat_digests(chats: DataFrame) -> DataFrame:
    """Digests of what a reader recovers from rendered conversations: all turns, and the loss text."""
    read = chats.select("conv_id", "formatted", parse_chats(F.col("formatted")).alias("turns"), arrow_udf(_masked, "string")("formatted", "loss_spans").alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
