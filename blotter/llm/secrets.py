"""Finding credentials in texts: all rules scanned in one pass over the bytes."""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from blotter.llm.automaton import Automaton, compile_rules
from blotter.llm.words import blocks

# Kinds in the order in which spans at one place are listed. Only ASCII classes, no look-around.
RULES = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
    "private_key": r"-----BEGIN [A-Z ]*PRIVATE KEY-----",
    "github": r"gh[opsru]_[A-Za-z0-9]{36,}",
    "slack": r"xox[abprs]-[A-Za-z0-9-]{10,}",
    "google": r"AIza[A-Za-z0-9_-]{35}",
    "stripe": r"[rs]k_live_[A-Za-z0-9]{20,}",
    "jwt": r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}",
    "url_password": r"://[A-Za-z0-9._-]+:[A-Za-z0-9._!$%^&*-]+@",
    "bearer": r"(?i:bearer)\x20[A-Za-z0-9._~+/-]{20,}",
    "pgp_key": r"-----BEGIN PGP PRIVATE KEY BLOCK-----",
    "age_key": r"AGE-SECRET-KEY-1[A-Z0-9]{58}",
    "aws_temporary": r"ASIA[A-Z0-9]{16}",
    "azure_storage": r"AccountKey=[A-Za-z0-9+/=]{80,}",
    "atlassian": r"ATATT3[A-Za-z0-9_=-]{50,}",
    "brevo": r"xkeysib-[0-9a-f]{64}-[A-Za-z0-9]{16}",
    "databricks": r"dapi[0-9a-f]{32}",
    "digitalocean": r"do[opr]_v1_[0-9a-f]{64}",
    "discord_hook": r"discord(?:app)?\.com/api/webhooks/[0-9]+/[A-Za-z0-9_-]{20,}",
    "docker": r"dckr_pat_[A-Za-z0-9_-]{20,}",
    "doppler": r"dp\.pt\.[A-Za-z0-9]{40,}",
    "facebook": r"EAACEdEose0cBA[0-9A-Za-z]{20,}",
    "figma": r"figd_[A-Za-z0-9_-]{40,}",
    "github_pat": r"github_pat_[A-Za-z0-9_]{22,}",
    "gitlab": r"gl(?:pat|rt|dt)-[A-Za-z0-9_-]{20,}",
    "google_client": r"GOCSPX-[A-Za-z0-9_-]{20,}",
    "google_session": r"ya29\.[A-Za-z0-9_-]{20,}",
    "grafana": r"glsa_[A-Za-z0-9]{32}_[0-9a-f]{8}",
    "heroku": r"HRKU-[A-Za-z0-9_-]{36,}",
    "huggingface": r"hf_[A-Za-z0-9]{30,}",
    "linear": r"lin_api_[A-Za-z0-9]{40}",
    "mailchimp": r"[0-9a-f]{32}-us[0-9]+",
    "mailgun": r"key-[0-9a-f]{32}",
    "newrelic": r"NRAK-[A-Z0-9]{27}",
    "notion": r"ntn_[A-Za-z0-9]{40,}",
    "npm": r"npm_[A-Za-z0-9]{36}",
    "openai": r"sk-(?:proj-)?[A-Za-z0-9_-]{40,}",
    "planetscale": r"pscale_(?:tkn|pw)_[A-Za-z0-9_-]{32,}",
    "postman": r"PMAK-[0-9a-f]{24}-[0-9a-f]{34}",
    "pulumi": r"pul-[0-9a-f]{40}",
    "pypi": r"pypi-[A-Za-z0-9_-]{50,}",
    "rubygems": r"rubygems_[0-9a-f]{48}",
    "sendgrid": r"SG\.[A-Za-z0-9_-]{16,}\.[A-Za-z0-9_-]{16,}",
    "sentry": r"sntrys_[A-Za-z0-9_+/=-]{40,}",
    "shopify": r"shp(?:at|ca|pa|ss)_[0-9a-fA-F]{32}",
    "slack_app": r"xapp-[0-9]-[A-Za-z0-9-]{20,}",
    "slack_hook": r"hooks\.slack\.com/services/[A-Za-z0-9/]{20,}",
    "square": r"sq0(?:atp|csp)-[A-Za-z0-9_-]{22,}",
    "stripe_hook": r"whsec_[A-Za-z0-9]{20,}",
    "telegram": r"[0-9]{8,}:AA[A-Za-z0-9_-]{33}",
    "terraform": r"[A-Za-z0-9]{14}\.atlasv1\.[A-Za-z0-9_-]{60,}",
    "vault": r"hv[sbr]\.[A-Za-z0-9_-]{24,}",
}
# Shortest match that counts; for assignments, shortest value.
LEAST = {"assign": 12, "access": 18, "hex": 16}

# What must be there for a rule whose beginning could be anything.
NEEDED = {
    "hex": rf"[0-9a-f]{{{LEAST['hex']}}}", "private_key": "-----BEGIN ", "url_password": r"://[A-Za-z0-9._-]+:[A-Za-z0-9._!$%^&*-]+@",
    "telegram": r":AA[A-Za-z0-9_-]", "terraform": r"\.atlasv1\.", "mailchimp": r"[0-9a-f]-us[0-9]",
}

SPANS = "array<struct<kind:string, start:int, end:int>>"
_EXACT = {kind: re.compile(pattern) for kind, pattern in RULES.items()}


@cache
def secret_automaton() -> Automaton:
    """The rules as one automaton. Most are told by how they begin, and end with the first letter of a
    repeat, which keeps the number of states small; the rules themselves confirm what it finds."""
    first_letter = lambda pattern: re.sub(r"\](?:\+|\{\d+,?\})(\)?).*", r"]\1", pattern)
    return compile_rules([NEEDED.get(kind) or first_letter(pattern) for kind, pattern in RULES.items()])


def find_spans(piece: str, offset: int = 0) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every match of every rule, each rule leftmost and without overlap."""
    found = []
    for kind, pattern in _EXACT.items():
        for m in pattern.finditer(piece):
            begin, end = m.span(m.re.groups)  # the value of an assignment, else the whole match
            if end - begin >= LEAST.get(kind, 0):
                found.append((offset + m.start(), kind, offset + m.end()))
    return found


def _scan(texts: list[str], automaton: Automaton) -> list[list[dict]]:
    spans: list[list[tuple[int, str, int]]] = [[] for _ in texts]
    parts = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = b"\n".join(parts)
    edges = np.concatenate(([0], np.cumsum([len(p) + 1 for p in parts])))
    seen = (-1, 0, 0)  # text, byte and character reached, to turn bytes into characters
    for start, end in automaton.matching_pieces(np.frombuffer(data, dtype=np.uint8)):
        k = int(np.searchsorted(edges, start, side="right")) - 1
        if k != seen[0]:
            seen = (k, int(edges[k]), 0)
        char = seen[2] + len(data[seen[1] : start].decode("utf-8", "surrogatepass"))
        seen = (k, start, char)
        spans[k] += find_spans(data[start:end].decode("ascii"), char)
    order = list(RULES)
    return [
        [{"kind": kind, "start": a, "end": b} for a, kind, b in sorted(found, key=lambda s: (s[0], order.index(s[1])))]
        for found in spans
    ]


def secret_spans(text: Column) -> Column:
    """Spans of likely credentials: kind, first character, and the one after the last. A null text has none."""
    automaton = secret_automaton()  # compiled here once and sent to the tasks
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array(_scan(block, automaton), kind) for block in blocks(texts)])

    return arrow_udf(scan, SPANS)(text)


def secret_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: number of assigned secrets, access keys and hexadecimal keys, a digest of those
    spans, and all spans as ``kind:start:end`` in order."""
    found = docs.select(F.col(doc_id), secret_spans(F.col(text)).alias("found"))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    of_kind = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    return found.select(
        doc_id,
        *(F.size(of_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed(of_kind("assign", "access", "hex")), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
