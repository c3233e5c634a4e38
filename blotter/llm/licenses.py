"""Licence statements in texts, by ordered signature rules.

Every licence has rules for the ways in which texts state it, from an SPDX tag down to a bare name, and
many have one for a sentence of their own text. A rule runs only where one of its keywords occurs. Where detections overlap, one that lies inside a
detection of higher priority is dropped, so "GNU Lesser General Public License" is not also a GPL.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from blotter.llm.words import ALNUM, blocks

# Words that stand for a licence wherever they occur, whatever else is found there.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# label: (keywords, name). Every spelling of a name holds one of the keywords. Names are matched against lower-case words with single spaces between them.
_VERSION = r"(?: ?v(?:ersion)? ?\d+| ?\d+)?(?: \d+)*(?: or (?:later|newer)| only)?(?: international| unported| generic)?"
NAMES = {
    "0bsd": (("0bsd", "zero clause"), r"0bsd|bsd zero clause"),
    "afl": (("academic",), r"academic free"),
    "agpl": (("affero",), r"(?:gnu )?affero general public"),
    "apache": (("apache",), r"apache(?: software)?"),
    "apsl": (("apple",), r"apple public source"),
    "artistic": (("artistic",), r"(?:perl )?artistic"),
    "beerware": (("beer",), r"beer ?ware"),
    "blueoak": (("blue",), r"blue oak model"),
    "bsd": (("bsd",), r"(?:(?:new|modified|simplified|original|revised|[234] clause) )*bsd(?: [234] clause)?"),
    "bsl": (("boost",), r"boost software"),
    "busl": (("business",), r"business source"),
    "cc-by": (("cc", "creative"), r"(?:cc|creative commons) (?:by|attribution)"),
    "cc-by-nc": (("nc", "commercial"), r"(?:cc|creative commons) by nc|(?:creative commons )?attribution non ?commercial"),
    "cc-by-nc-nd": (("nc", "commercial"), r"(?:cc|creative commons) by nc nd|(?:creative commons )?attribution non ?commercial no ?deriv(?:ative)?s"),
    "cc-by-nc-sa": (("nc", "commercial"), r"(?:cc|creative commons) by nc sa|(?:creative commons )?attribution non ?commercial share ?alike"),
    "cc-by-nd": (("nd", "deriv"), r"(?:cc|creative commons) by nd|(?:creative commons )?attribution no ?deriv(?:ative)?s"),
    "cc-by-sa": (("sa", "share"), r"(?:cc|creative commons) by sa|(?:creative commons )?attribution share ?alike"),
    "cc0": (("cc0",), r"(?:creative commons )?cc0(?: universal)?"),
    "cddl": (("distribution",), r"common development and distribution"),
    "cecill": (("cecill",), r"cecill(?: [bc])?"),
    "cpal": (("attribution",), r"common public attribution"),
    "cpl": (("common",), r"common public"),
    "ecl": (("educational",), r"educational community"),
    "efl": (("eiffel",), r"eiffel forum"),
    "elastic": (("elastic",), r"elastic"),
    "epl": (("eclipse",), r"eclipse public"),
    "eupl": (("european",), r"european union public"),
    "gfdl": (("documentation",), r"(?:gnu )?free documentation"),
    "gpl": (("general",), r"(?:gnu )?general public"),
    "hpnd": (("historical",), r"historical permission notice and disclaimer"),
    "ijg": (("jpeg",), r"independent jpeg group"),
    "ipl": (("ibm",), r"ibm public"),
    "isc": (("isc",), r"isc"),
    "lgpl": (("general",), r"(?:gnu )?(?:lesser|library) general public"),
    "libpng": (("libpng",), r"libpng"),
    "lppl": (("latex",), r"latex project public"),
    "lpl": (("lucent",), r"lucent public"),
    "mit": (("mit", "expat", "x11"), r"mit|expat|x11"),
    "mpl": (("mozilla",), r"mozilla public"),
    "ms-pl": (("microsoft",), r"microsoft public"),
    "ms-rl": (("microsoft",), r"microsoft reciprocal"),
    "mulan": (("mulan",), r"mulan (?:permissive software|psl)"),
    "ncsa": (("illinois",), r"university of illinois ncsa(?: open source)?"),
    "odbl": (("database",), r"open (?:data commons )?(?:open )?database"),
    "odc-by": (("commons",), r"open data commons attribution"),
    "ofl": (("font",), r"(?:sil )?open font"),
    "ogl": (("government",), r"open government"),
    "openssl": (("openssl",), r"openssl"),
    "osl": (("open",), r"open software"),
    "php": (("php",), r"php"),
    "polyform": (("polyform",), r"polyform (?:noncommercial|small business|strict|shield)"),
    "postgresql": (("postgresql",), r"postgresql"),
    "psf": (("python",), r"python(?: software foundation)?"),
    "qpl": (("q",), r"q public"),
    "rpl": (("reciprocal",), r"reciprocal public"),
    "ruby": (("ruby",), r"ruby"),
    "sspl": (("server",), r"server side public"),
    "sleepycat": (("sleepycat",), r"sleepycat"),
    "tcl": (("tcl",), r"tcl(?: tk)?"),
    "unicode": (("unicode",), r"unicode"),
    "unlicense": (("unlicense",), r"unlicense"),
    "upl": (("universal",), r"universal permissive"),
    "vim": (("vim",), r"vim"),
    "w3c": (("w3c",), r"w3c(?: software(?: notice and)?)?"),
    "wtfpl": (("what",), r"do what the fuck you want to public"),
    "zlib": (("zlib",), r"zlib(?: libpng)?"),
    "zpl": (("zope",), r"zope public"),
}
# SPDX identifiers and common abbreviations, where they differ from the names. They are too short to
# stand for a licence after "by", as in "published by".
SHORT_NAMES = {
    "afl": "afl",
    "agpl": "(?:gnu )?agpl",
    "apache": "asl",
    "apsl": "apsl",
    "blueoak": "blueoak",
    "bsl": "bsl 1 0",
    "busl": "busl|bsl 1 1",
    "cddl": "cddl",
    "cpal": "cpal",
    "cpl": "cpl",
    "ecl": "ecl",
    "efl": "efl",
    "epl": "epl",
    "eupl": "eupl",
    "gfdl": "(?:gnu )?(?:gfdl|fdl)",
    "gpl": "(?:gnu )?gpl",
    "hpnd": "hpnd",
    "ijg": "ijg",
    "ipl": "ipl",
    "lgpl": "(?:gnu )?lgpl",
    "lppl": "lppl",
    "lpl": "lpl",
    "mpl": "mpl",
    "ms-pl": "ms pl",
    "ms-rl": "ms rl",
    "mulan": "mulanpsl",
    "ncsa": "ncsa",
    "odbl": "odbl",
    "odc-by": "odc by",
    "ofl": "ofl",
    "ogl": "ogl(?: uk)?",
    "osl": "osl",
    "psf": "psf",
    "qpl": "qpl",
    "rpl": "rpl",
    "sspl": "sspl",
    "upl": "upl",
    "wtfpl": "wtfpl",
    "zpl": "zpl",
}
# Sentences that only the licence's own text has. Of two that start alike, the longer one counts.
_TO_ANYONE = "permission is hereby granted free of charge"
_TO_USE = "permission to use copy modify (?:and )?(?:or )?distribute (?:and sell )?this software"
GRANTS = {
    "mit": _TO_ANYONE,
    "bsl": f"{_TO_ANYONE} to any person or organization obtaining a copy of the software",
    "ncsa": f"{_TO_ANYONE} to any person obtaining a copy of this software and associated documentation files the software to deal with",
    "ofl": f"{_TO_ANYONE} to any person obtaining a copy of the font software",
    "unicode": f"{_TO_ANYONE} to any person obtaining a copy of (?:the unicode )?data files",
    "upl": "permission is hereby granted to any person obtaining a copy of this software associated documentation and or data",
    "bsd": "redistribution and use in source and binary forms",
    "isc": f"{_TO_USE} for any purpose with or without fee is hereby granted",
    "0bsd": f"{_TO_USE} for any purpose with or without fee is hereby granted the software is provided",
    "hpnd": f"{_TO_USE} and its documentation for any purpose (?:and without fee is hereby granted|is hereby granted without fee)",
    "postgresql": f"{_TO_USE} and its documentation for any purpose without fee and without a written agreement is hereby granted",
    "zlib": "permission is granted to anyone to use this software for any purpose including commercial applications",
    "unlicense": "free and unencumbered software released into the public domain",
    "cc0": "to the extent possible under law .{1,200}? (?:has|have) waived all copyright",
    "beerware": "you can do whatever you want with this stuff",
    "wtfpl": "you just do what the fuck you want to",
}
# Ways to state a licence, most telling first: priority, confidence, pattern around the name.
_TERMS = r"(?:the |an? )?(?:terms of )?(?:the )?"
_OFFERED = r"(?:licen[cs]ed|released|distributed|available|published|provided)"
FORMS = (
    (3, 0.9, rf"{_OFFERED} under {_TERMS}(?:{{any}}){{version}}(?: licen[cs]es?{{version}})?"),
    (3, 0.9, rf"{_OFFERED} by {_TERMS}(?:{{name}}){{version}}(?: licen[cs]es?{{version}})?"),
    (2, 0.8, r"(?:subject to|governed by|see|terms of|according to) (?:the |an? )?(?:{any}){version}(?: style| type| like)? licen[cs]es?{version}"),
    (1, 0.6, r"(?:{any}){version}(?: style| type| like)? licen[cs](?:es?|ed){version}"),
)
GRANT_PRIORITY, GRANT_SCORE = 3, 0.9
# A tag, or a field such as `"license": "MIT"`, is followed by identifiers joined by "and" or "or", each with exceptions perhaps.
_TAG = re.compile(r"(?<![^ ])spdx license identifier ")
_FIELD = re.compile(rb"""(?i)\blicen[cs]es?["']?[ \t]*[:=][ \t]*[\[({"' \t]*(?=[a-z0-9])""")
_NEXT = re.compile(r"(?: with (?:[^ ]+ ){1,6}?(?:exception|note)(?: \d+)*)? (?:and|or) (?:the )?")
TAG_PRIORITY, TAG_SCORE = 4, 1.0
FIELD_PRIORITY, FIELD_SCORE = 3, 0.9
# A further licence in a sentence must be named so that no product can be meant.
_NO_PRODUCT = re.compile(r".*\d|mit|(?:new |modified |simplified )?bsd|isc|expat|unlicense|.* license")
# Nothing is detected in a text without one of these.
GATES = (
    b"licen", b"released under", b"distributed under", b"available under", b"published under", b"provided under",
    b"hereby granted", b"redistribution and use in source", b"permission is granted to anyone", b"unencumbered software",
    b"extent possible under law", b"want with this stuff", b"just do what the fuck",
)

REPORT = "n_words bigint, phrases array<struct<label:string, word:bigint>>, detections array<struct<label:string, word:bigint, score:double>>"


@dataclass(frozen=True)
class Rule:
    label: str
    keywords: tuple[str, ...]
    priority: int
    score: float
    pattern: re.Pattern


def _pattern(body: str) -> re.Pattern:
    return re.compile(rf"(?<![^ ])(?:{body})(?![^ ])")


def _any_name(label: str) -> str:
    return "|".join((NAMES[label][1], *([SHORT_NAMES[label]] if label in SHORT_NAMES else [])))


def _keywords(label: str) -> tuple[str, ...]:
    """Each spelling of the licence holds one of these, which leave out optional parts."""
    short = re.sub(r"\(\?:[^()]*\)\?", "", SHORT_NAMES.get(label, ""))
    return (*NAMES[label][0], *re.findall(r"[a-z][a-z0-9 ]+", short))


@cache
def rules() -> tuple[Rule, ...]:
    """Every licence in every form, and the sentences of the licence texts."""
    stated = [
        Rule(label, _keywords(label), priority, score, _pattern(form.format(name=NAMES[label][1], any=_any_name(label), version=_VERSION)))
        for priority, score, form in FORMS
        for label in NAMES
    ]
    return (*stated, *(Rule(label, ("",), GRANT_PRIORITY, GRANT_SCORE, _pattern(text)) for label, text in GRANTS.items()))


@cache
def identifiers() -> tuple[tuple[str, re.Pattern], ...]:
    return tuple((label, _pattern(f"(?:{_any_name(label)}){_VERSION}")) for label in NAMES)


def _named_from(text: str, at: int) -> Iterator[tuple[int, int, str]]:
    """(start, end, label) of the licences listed from ``at`` on."""
    while named := [(m.end(), label) for label, pattern in identifiers() if (m := pattern.match(text, at))]:
        end, label = max(named)
        yield at, end, label
        more = _NEXT.match(text, end)
        if not more:
            break
        at = more.end()


def tagged(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, label) of every licence that an SPDX tag names; the first one begins with the tag."""
    for tag in _TAG.finditer(text):
        for k, (start, end, label) in enumerate(_named_from(text, tag.end())):
            yield start if k else tag.start(), end, label


def detect(text: str, fields: Sequence[int] = ()) -> list[tuple[int, int, str, float]]:
    """(start, end, label, score) of the detections that none of higher rank contains, in order.

    Rank is the form's priority, then length. ``fields`` are the places where a licence field has its value.
    """
    found = []
    for rule in rules():
        if any(word in text for word in rule.keywords):
            for m in rule.pattern.finditer(text):
                found.append((m.start(), -m.end(), -rule.priority, rule.label, rule.score))
                if rule.priority == GRANT_PRIORITY and (more := _NEXT.match(text, m.end())):
                    found += [
                        (start, -end, -rule.priority, label, rule.score)
                        for start, end, label in _named_from(text, more.end()) if _NO_PRODUCT.match(text[start:end + 8])
                    ]
    found += [(start, -end, -TAG_PRIORITY, label, TAG_SCORE) for start, end, label in tagged(text)]
    found += [(start, -end, -FIELD_PRIORITY, label, FIELD_SCORE) for at in fields for start, end, label in _named_from(text, at)]
    # In this order, whatever contains a detection comes before it: the farthest end so far tells, for each priority.
    farthest, kept = [0] * (TAG_PRIORITY + 1), []
    for start, end, priority, label, score in sorted(set(found)):
        if max(farthest[-priority:]) < -end:
            kept.append((start, -end, label, score))
        farthest[-priority] = max(farthest[-priority], -end)
    return kept


def _scan(text: str) -> dict:
    raw = text.encode("utf-8", "surrogatepass")
    data = raw.translate(ALNUM)
    words = [w for w in data.split(b" ") if w]
    joined = b" ".join(words)  # a statement may be broken into lines
    if not any(gate in joined for gate in GATES):
        return {"n_words": len(words), "phrases": [], "detections": []}
    plain = joined.decode("utf-8", "surrogatepass")
    starts = [0, *(m.end() for m in re.finditer(" ", plain))]
    word = lambda at: bisect_right(starts, at) - 1
    values = [m.end() for m in _FIELD.finditer(raw)]
    places = [m.start() for m in re.finditer(rb"[^ ]+", data)] if values else []
    fields = [starts[k] for k in (bisect_left(places, at) for at in values) if k < len(starts)]
    phrases = [
        {"label": label, "word": word(m.start())}
        for phrase, label in PHRASES.items()
        for m in re.finditer(rf"(?<![^ ]){phrase}(?![^ ])", plain)
    ]
    detections = [{"label": label, "word": word(start), "score": score} for start, _, label, score in detect(plain, fields)]
    return {"n_words": len(words), "phrases": phrases, "detections": detections}


def _license_scan(texts: pa.Array) -> pa.Array:
    kind = pa.struct([
        ("n_words", pa.int64()),
        ("phrases", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
        ("detections", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("score", pa.float64())]))),
    ])
    return pa.concat_arrays([pa.array([_scan(t) for t in block], kind) for block in blocks(texts)])


def license_scan(text: Column) -> Column:
    """Number of words, places of the fixed phrases, and licence detections. Null counts as empty."""
    return arrow_udf(_license_scan, REPORT)(text)


def license_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: words, places of the fixed phrases with their first and last word, the labels they
    give, all labels, and the confidence of the best detection (0 without one)."""
    scan = docs.select(F.col(doc_id), license_scan(F.col(text)).alias("s")).select(doc_id, "s.*")
    labels = lambda *found: F.array_join(F.array_sort(F.array_distinct(F.concat(*found))), ",")
    of_phrases, detected = F.col("phrases.label"), F.col("detections.label")
    return scan.select(
        doc_id, "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        labels(of_phrases).alias("base_labels"),
        labels(of_phrases, detected).alias("labels"),
        F.greatest(
            F.coalesce(F.array_max("detections.score"), F.lit(0.0)),
            F.when(F.size("phrases") > 0, 0.6).otherwise(0.0),
        ).alias("score"),
    )
