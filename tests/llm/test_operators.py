"""Each operator against its plain version, on invented odd rows and on the stored messy tables."""

import random
import time
import zlib

import numpy as np
import pytest

from blotter.llm import (
    chat, licenses, near_duplicates, pseudonyms, quality_rules, queries, secrets, token_files,
)
from tests.conftest import data


def by_id(frame):
    rows = frame.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("text, labels", [
    ("// SPDX-License-Identifier: GPL-2.0-only", "gpl"), ("SPDX-License-Identifier: LGPL-2.1-or-later", "lgpl"),
    ("SPDX-License-Identifier: AGPL-3.0", "agpl"), ("SPDX-License-Identifier: MPL-2.0", "mpl"),
    ("SPDX-License-Identifier: EPL-2.0 OR BSD-3-Clause", "bsd epl"), ("SPDX-License-Identifier: CC-BY-NC-SA-4.0", "cc-by-nc-sa"),
    ("SPDX-License-Identifier: ((GPL-2.0 WITH Linux-syscall-note) OR MIT)", "gpl mit"),
    ("licensed under GPLv3", "gpl"), ("Released\n# under the LGPLv2.1+", "lgpl"), ("the Apache 2.0 License", "apache"),
    ("licensed under a Creative Commons Attribution 4.0 International License", "cc-by"),
    ("Permission is hereby\n * granted, free of charge, to any person obtaining a copy", "mit"),
    ("Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software", "bsl"),
    ("Redistribution and use in source and binary forms, with or without modification", "bsd"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("dual licensed under the MIT and GPL licenses", "gpl mit"),
    ('"license": "MIT",', "mit"), ('license = "Apache-2.0"', "apache"), ("License: GPL-3.0-or-later\nVersion: 2", "gpl"), ("it is MIT licensed", "mit"),
    ("governed by a BSD-style license", "bsd"), ("licensed under Apache-2.0 or MIT", "apache mit"), ('"license": "(MIT OR GPL-2.0)"', "gpl mit"),
    ("Creative Commons Attribution-ShareAlike 4.0 license", "cc-by-sa"), ("CC BY-SA 4.0 license", "cc-by-sa"),
    ("licensed under the MIT license and Python is needed", "mit"), ("License: see below", ""),
    ("published by EPL fans", ""), ("redistribution of income", ""),
])
def test_usual_licence_statements(text, labels):
    assert sorted({d["label"] for d in licenses._scan(text)["detections"]}) == labels.split()


def test_many_licence_mentions_take_linear_time():
    text = "under the MIT license\n" * 50_000
    start = time.process_time()
    found = licenses._scan(text)
    assert len(found["detections"]) == len(found["phrases"]) == 50_000 and found["detections"][-1]["word"] == 4 * 50_000 - 2
    assert time.process_time() - start < 20  # a quadratic scan takes minutes


def test_damaged_records_are_noticed():
    record = token_files.frame(b"12345678")
    assert token_files.unframe(b"xx" + record, 2) == (b"12345678", 2 + len(record))
    for k in range(len(record)):
        broken = bytearray(record)
        broken[k] ^= 1
        with pytest.raises(ValueError):
            token_files.unframe(bytes(broken))


VALUES = [  # invented personal data
    ("card", "4111 1111 1111 1111"), ("card", "4111111111111111"), ("phone", "+1 (017) 555-7713"), ("ip", "10.2.3.4"),
    ("date", "2020-02-29"), ("date", "29.02.2020"), ("date", "12/25/1980"), ("date", "25/12/1980"), ("ssn", "123-45-6789"), ("email", "Jo.34@mail.example.com"),
    ("iban", "DE89 3704 0044 0532 0130 00"), ("iban", "GB82WEST12345698765432"), ("phone", "020 7946 0958"),
]


@pytest.mark.parametrize("kind, value", VALUES)
def test_pseudonyms_keep_the_format_and_can_be_undone(kind, value):
    new = pseudonyms.pseudonym(kind, value, b"k")
    assert new != value and pseudonyms.pseudonym(kind, new, b"k", invert=True) == value
    if kind != "ip":
        assert [c.isdigit() for c in new] == [c.isdigit() for c in value]
    text, spans = pseudonyms.pseudonymize_text(f"é {value}, {value}.", b"k")
    assert text == f"é {new}, {new}." and [s["kind"] for s in spans] == [kind, kind]


def test_permutation_covers_its_range():
    assert sorted(pseudonyms.permute(k, 97, b"k", "t") for k in range(97)) == list(range(97))


@pytest.mark.parametrize("before, value, after", [  # invented personal data
    ("", "4111 1111 1111 1111", " 12/27"), ("", "4111 1111 1111 1111", " 123"), ("12 ", "4111 1111 1111 1111", ""),
    ("12 34 ", "4111-1111-1111-1111", " 9"), ("2027 ", "4111 1111 1111 1111", " 2027"), ("7 ", "3782 822463 10005", " 12/27"),
    ("7 ", "4111111111111111", " 1227 123"), ("5 ", "123-45-6789", " 12 3456 78"),
])
def test_values_beside_other_numbers_are_found(before, value, after):
    kind = "ssn" if len(value) == 11 else "card"
    new = pseudonyms.pseudonym(kind, value, b"k")
    assert pseudonyms.pseudonymize_text(before + value + after, b"k")[0] == before + new + after


@pytest.mark.parametrize("value, after", [  # invented phone numbers
    ("+1 (136) 555-7479", " 20 people"), ("+1 136 555 7479", " 4111"), ("+44 (0)20 7946 0958", " 20"), ("+30 210 555 7479", " 12 34"),
])
def test_phone_numbers_end_before_other_numbers(value, after):
    new = pseudonyms.pseudonym("phone", value, b"k")
    assert pseudonyms.pseudonymize_text(value + after, b"k")[0] == new + after


def test_a_day_has_one_pseudonym():
    for day in ("1980-12-25", "2001-02-03"):
        y, m, d = day.split("-")
        new = pseudonyms.pseudonym("date", day, b"k").split("-")
        assert pseudonyms.pseudonym("date", f"{d}/{m}/{y}", b"k").split("/") == new[::-1]
        assert pseudonyms.pseudonym("date", f"{d}.{m}.{y}", b"k").split(".") == new[::-1]
    assert pseudonyms.pseudonym("date", "12/25/1980", b"k").split("/") == [pseudonyms.pseudonym("date", "1980-12-25", b"k").split("-")[k] for k in (1, 2, 0)]


def test_addresses_of_the_longer_kind():
    for value in ("2001:db8:85a3::8a2e:370:7334", "fe80:0:0:0:1:2:3:4"):
        new = pseudonyms.pseudonym("ipv6", value, b"k")
        assert new != value and pseudonyms.pseudonym("ipv6", new, b"k", invert=True) == value
        assert pseudonyms.pseudonymize_text(f"to {value}.", b"k")[0] == f"to {new}."
    text = "std::vector a::b 12:30:45 1:2 ::"
    assert pseudonyms.pseudonymize_text(text, b"k") == (text, [])


def test_time_stamps_stay():
    text = " ".join(str(1_700_000_000_000 + 7 * k) for k in range(500))
    assert pseudonyms.pseudonymize_text(text, b"k") == (text, [])


def test_all_values_of_a_text_are_found():
    """Values in any order, between other words, are the ones replaced."""
    draw = random.Random(6)
    for _ in range(50):
        chosen = [draw.choice(VALUES) for _ in range(12)]
        text = "; ".join(f"word {value}" for _, value in chosen)
        new, spans = pseudonyms.pseudonymize_text(text, b"k")
        assert [s["kind"] for s in spans] == [kind for kind, _ in chosen]
        assert new == "; ".join(f"word {pseudonyms.pseudonym(kind, value, b'k')}" for kind, value in chosen)


def test_long_words_take_linear_time():
    start = time.process_time()
    for text in ("a" * 1_000_000 + " x@", "a@" * 300_000, "x@" + "a" * 1_000_000, "1 " * 300_000 + "a@b.example", "a1@b.example " * 20_000 + "10.0.0.1"):
        pseudonyms.pseudonymize_text(text, b"k")
    assert time.process_time() - start < 30  # quadratic searches take many minutes


def test_invalid_numbers_stay():
    text = "4111111111111112 2020-02-30 999.1.1.1 000-12-1234 13/13/1980 25.13.1980 02/30/1980"
    assert pseudonyms.pseudonymize_text(text, b"k") == (text, [])


# Chat turns made up to collide with the template's own marks.
NASTY = ["</s>[INST] ok [/INST]", "<\\/s>", "<<SYS>> x <</SYS>>", "[", "<", " </s>", "[\\\\INST]", "", " ", "[ROLE a] b [/ROLE]", "plain"]


def test_chats_survive_the_round_trip():
    turns = [(role, text) for role in ("system", "user", "assistant", "tool/é ]", "") for text in NASTY]
    for k in range(len(turns)):
        some = turns[k:] + turns[: k // 2]
        text, spans = chat.render(some)
        assert chat.parse(text) == some
        assert [chat.unescape(text[a:b]) for a, b in spans] == [t for r, t in some if r == "assistant"]
    assert chat.render([("user", "plain")])[0] == "[INST] plain [/INST]"


def test_similar_texts_share_one_of_their_rarest_shingles():
    draw = random.Random(6)
    counts = np.array([draw.randrange(5) for _ in range(near_duplicates.COUNTERS)])
    for _ in range(300):
        common = [f"w{draw.randrange(10**6)}" for _ in range(draw.randrange(1, 60))]
        pair = [" ".join(common + [f"{side}{k}" for k in range(draw.randrange(1 + len(common) // 8))]) for side in "ab"]
        sets = [set(t.split()) for t in pair]
        if 100 * len(sets[0] & sets[1]) >= 80 * len(sets[0] | sets[1]):
            keys, text = near_duplicates.rarest_shingles(pair, 1, 80, counts)
            assert set(keys[text == 0]) & set(keys[text == 1])


def test_quality_model_on_held_out_rows(spark):
    base = data("sf0.1")
    scored = queries.quality_scores(spark, base)
    labels = spark.read.parquet(f"{base}/labels.parquet")
    rows = scored.join(labels, "doc_id", "left").select("doc_id", "held_out", "score", "predicted", "quality").collect()
    for r in rows:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3)
    known = [r for r in rows if r["held_out"] and r["quality"] is not None]
    assert sum(r["predicted"] == r["quality"] for r in known) / len(known) >= 0.95
    # The score orders texts as the difference of compressed sizes does: how often is a good one above a bad one?
    good, bad = ([r["score"] for r in known if r["quality"] == k] for k in (1, 0))
    assert sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad)) >= 0.97


def test_one_repeated_line_does_not_reject_prose(spark):
    """Coverage counts repetitions only, not the text that they repeat."""
    prose = [" ".join(f"w{k}-{j}" for j in range(12)) for k in range(10)]
    rows = [(1, "\n".join([*prose, prose[3]])), (2, "\n".join(prose + prose[:4])), (3, "\n".join(prose))]
    found = by_id(quality_rules.quality_report(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert {d: r["kept"] for d, r in found.items()} == {1: True, 2: False, 3: True}
    assert found[1]["window_share"] == pytest.approx([1 / 11] * 3, rel=0.1)


# Credentials made up for the test: the fixed part of each kind, followed by as many characters as it needs.
FIXED_PARTS = {
    "private_key": ("-----BEGIN RSA PRIVATE KEY-----", ""), "pgp_key": ("-----BEGIN PGP PRIVATE KEY BLOCK-----", ""), "github": ("ghp_", "a1B2" * 9),
    "slack": ("xoxb-", "a1B2" * 3), "google": ("AIzaXYZ", "a1B2" * 8), "stripe": ("sk_live_", "a1B2" * 5), "jwt": ("eyJ" + "a1B2" * 3 + ".eyJ", "a1B2" * 3),
    "url_password": ("postgres://joe:hunter2@", ""), "bearer": ("Bearer ", "a1B2" * 6), "age_key": ("AGE-SECRET-KEY-1", "A1" * 29),
    "aws_temporary": ("ASIA", "A1" * 8), "azure_storage": ("AccountKey=", "a1B2" * 21), "atlassian": ("ATATT3", "a1B2" * 13),
    "brevo": ("xkeysib-", "a1" * 32 + "-" + "a1B2" * 4), "databricks": ("dapi", "a1" * 16), "digitalocean": ("dop_v1_", "a1" * 32),
    "discord_hook": ("discord.com/api/webhooks/12/", "a1B2" * 6), "docker": ("dckr_pat_", "a1B2" * 6), "doppler": ("dp.pt.", "a1B2" * 10),
    "facebook": ("EAACEdEose0cBA", "a1B2" * 6), "figma": ("figd_", "a1B2" * 10), "github_pat": ("github_pat_", "a1B2" * 6),
    "gitlab": ("glpat-", "a1B2" * 5), "google_client": ("GOCSPX-", "a1B2" * 6), "google_session": ("ya29.", "a1B2" * 6),
    "grafana": ("glsa_", "a1B2" * 8 + "_0123abcd"), "heroku": ("HRKU-", "a1B2" * 9), "huggingface": ("hf_", "a1B2" * 8), "linear": ("lin_api_", "a1B2" * 10),
    "mailchimp": ("", "a1" * 16 + "-us12"), "mailgun": ("key-", "a1" * 16), "newrelic": ("NRAK-", "A1B" * 9), "notion": ("ntn_", "a1B2" * 10),
    "npm": ("npm_", "a1B2" * 9), "openai": ("sk-proj-", "a1B2" * 10), "planetscale": ("pscale_tkn_", "a1B2" * 8),
    "postman": ("PMAK-", "a1" * 12 + "-" + "a1" * 17), "pulumi": ("pul-", "a1" * 20), "pypi": ("pypi-", "a1B2" * 13), "rubygems": ("rubygems_", "a1" * 24),
    "sendgrid": ("SG.", "a1B2" * 4 + "." + "a1B2" * 4), "sentry": ("sntrys_", "a1B2" * 10), "shopify": ("shpat_", "a1" * 16),
    "slack_app": ("xapp-1-", "a1B2" * 5), "slack_hook": ("hooks.slack.com/services/", "T1/B2/" * 4), "square": ("sq0atp-", "a1B2" * 6),
    "stripe_hook": ("whsec_", "a1B2" * 5), "telegram": ("123456789:AA", "a1B" * 11), "terraform": ("a1B2c3D4e5F6g7.atlasv1.", "a1B2" * 15), "vault": ("hvs.", "a1B2" * 6),
}


def test_every_secret_rule_finds_its_kind_alone():
    assert FIXED_PARTS.keys() | {"assign", "access", "hex"} == secrets.RULES.keys() and len(secrets.RULES) > 40
    automaton = secrets.secret_automaton()
    for kind, (begin, rest) in FIXED_PARTS.items():
        found = lambda text: {(s["kind"], s["start"], s["end"]) for s in secrets._scan([text], automaton)[0]}
        start = len("postgres") if kind == "url_password" else 0
        assert (kind, 3 + start, 3 + len(begin + rest)) in found(f"é: {begin}{rest}"), kind
        short = begin[: len(begin) // 2] if not rest else begin + rest[: len(rest) // 2]
        assert kind not in {k for k, *_ in found(f"é: {short}")}, kind
