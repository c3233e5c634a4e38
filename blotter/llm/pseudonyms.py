"""Personal data replaced by pseudonyms of the same format.

Numbers and dates that pass validation are permuted by a keyed Feistel network within the set of valid
values of their format: a card number becomes another with a right check digit, a date another date.
The permutation depends on the key alone, so equal values get equal pseudonyms in all documents, and
whoever holds the key can invert it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import deque
from datetime import date, timedelta
from functools import cache, lru_cache
from hashlib import blake2b
from ipaddress import IPv6Address

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

ROUNDS = 10
FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)
_ALPHABET = "abcdefghijklmnopqrstuvwxyz"

PSEUDONYMIZED = "text string, spans array<struct<kind:string, start:int, end:int>>"

_FOUND_NUMBERS = re.compile(
    r"(?=[\d+(])(?:"  # rejects most characters at once
    r"(?<![\d.])(?P<ip>\d{1,3}(?:\.\d{1,3}){3})(?![\d.]*\d)"
    r"|(?<![\d-])(?P<date>\d{4}-\d{2}-\d{2}|\d{2}[/.]\d{2}[/.]\d{4})(?![\d-])"
    r"|(?<![\w-])(?P<ssn>\d{3}-\d{2}-\d{4})(?![\w-])"
    r"|(?<![\w+])(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}"
    r"|\(\d{3}\) ?\d{3}-\d{4}|\d{3}[.-]\d{3}[.-]\d{4}|(?<![.-])0\d{1,4}[ -]\d{3,4}[ -]\d{3,4}(?![\w-]))(?!\d)"
    r"|(?<!\d)(?P<card>\d(?:[ -]?\d){12,18})(?!\d))"
)
# Values that may begin with a letter are looked for by what they always hold.
_NAME_BYTES = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,}")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?= ?[A-Z0-9]{4})")
_IPV6 = re.compile(r"(?<![\w:.])(?:[0-9A-Fa-f]{1,4}:|::)[0-9A-Fa-f:]{2,37}(?![\w:])")
# Characters of an account number with its country code.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AT": 20, "BE": 16, "BG": 22, "BR": 29, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24,
    "FI": 18, "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IS": 26, "IT": 27, "LI": 21, "LT": 20, "LU": 20,
    "LV": 21, "MC": 27, "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "RS": 22, "SA": 24, "SE": 24, "SI": 19, "SK": 24,
    "SM": 27, "TR": 26, "UA": 29,
}
# Digits after the country code, for countries where all numbers (or all but a few old ones) have as many.
PHONE_DIGITS = {
    "1": 10, "7": 10, "20": 10, "27": 9, "30": 10, "31": 9, "33": 9, "34": 9, "40": 9, "41": 9, "44": 10, "45": 8, "47": 8, "48": 9,
    "51": 9, "52": 10, "56": 9, "57": 10, "61": 9, "63": 10, "65": 8, "66": 9, "84": 9, "86": 11, "90": 10, "91": 10, "92": 10,
    "351": 9, "353": 9, "357": 8, "380": 9, "420": 9, "421": 9, "852": 8, "966": 9, "971": 9, "972": 9,
}
MOST_PHONE_DIGITS = 15  # with the country code, in any country
# How card numbers are written, and which numbers issuers give out. Both tell a card from its neighbours.
_CARD_SHAPES = tuple(re.compile(shape + r"(?!\d)") for shape in (
    r"\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}", r"\d{4}([ -]?)\d{6}\1\d{4,5}", r"\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}\1\d{3}", r"\d{13,19}",
))
_ISSUED = re.compile(r"4\d{12}(?:\d{3}){0,2}|(?:5[1-5]|2[2-7]|35)\d{14}|3[47]\d{13}|3[0689]\d{12}|6\d{15,18}")


def permute(value: int, size: int, key: bytes, tweak: str, invert: bool = False) -> int:
    """A keyed permutation of range(size): Feistel rounds over two digits of base ceil(sqrt(size)),
    repeated while the result lies outside the range."""
    base = max(2, int(size**0.5))
    while base * base < size:
        base += 1
    while True:
        left, right = divmod(value, base)
        for k in reversed(range(ROUNDS)) if invert else range(ROUNDS):
            fixed = left if invert else right
            word = blake2b(f"{tweak}:{size}:{k}:{fixed}".encode(), key=key, digest_size=16).digest()
            shift = int.from_bytes(word) % base
            left, right = ((right - shift) % base, left) if invert else (right, (left + shift) % base)
        value = left * base + right
        if value < size:
            return value


def _check_digit(digits: str) -> str:
    """The digit that completes a number to a valid sum (every second digit doubled)."""
    total = sum(sum(divmod(int(d) * (2 if k % 2 == 0 else 1), 10)) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _refill(shape: str, digits: str) -> str:
    """The text ``shape`` with its digits replaced in order."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in shape)


def _digits(value: str, key: bytes, kind: str, invert: bool) -> str:
    digits = re.sub(r"\D", "", value)
    return _refill(value, f"{permute(int(digits), 10 ** len(digits), key, f'{kind}{len(digits)}', invert):0{len(digits)}d}")


def _phone_end(value: str) -> int:
    """Where a phone number ends whose last groups may belong to numbers behind it."""
    if value[0] != "+":
        return len(value)
    digits = re.sub(r"\D", "", value)
    code = next((digits[:k] for k in (1, 2, 3) if digits[:k] in PHONE_DIGITS), None)
    ends = {len(re.findall(r"\d", value[: m.end()])): m.end() for m in re.finditer(r"\d+", value)}
    if code:
        wanted = len(code) + PHONE_DIGITS[code] + ("(0)" in value)  # a zero that is only dialled within the country
        if wanted in ends:
            return ends[wanted]
    return max((end for count, end in ends.items() if count <= MOST_PHONE_DIGITS), default=len(value))


def _valid_card(digits: str) -> bool:
    return _check_digit(digits[:-1]) == digits[-1]


def _issued_card(text: str, start: int) -> int | None:
    """The end of the card number that starts here, if it is written and numbered as issuers do."""
    for shape in _CARD_SHAPES:
        if m := shape.match(text, start):
            digits = re.sub(r"\D", "", m[0])
            if _ISSUED.fullmatch(digits) and _valid_card(digits):
                return m.end()
    return None


def _card(value: str, key: bytes, invert: bool) -> str | None:
    digits = re.sub(r"\D", "", value)
    if not _valid_card(digits):
        return None
    body = _digits(digits[:-1], key, "card", invert)
    return _refill(value, body + _check_digit(body))


def _ip(value: str, key: bytes, invert: bool) -> str | None:
    parts = [int(p) for p in value.split(".")]
    if max(parts) > 255:
        return None
    moved = permute(int.from_bytes(bytes(parts)), 1 << 32, key, "ip", invert)
    return ".".join(map(str, moved.to_bytes(4)))


@cache
def _days(late: bool) -> tuple[date, ...]:
    """All days up to the 12th of a month, or all later ones. Only the later ones can be written month first, so these stay among themselves."""
    return tuple(day for k in range((LAST_DAY - FIRST_DAY).days + 1) if ((day := FIRST_DAY + timedelta(k)).day > 12) == late)


def _date(value: str, key: bytes, invert: bool) -> str | None:
    """Slashed dates are read day first, or month first where that is the only way. A day has one pseudonym in all formats."""
    year_first = value[4] == "-"
    month_first = value[2] == value[5] == "/" and int(value[3:5]) > 12
    first, second = (value[3:5], value[:2]) if month_first else (value[:2], value[3:5])
    order = (value[:4], value[5:7], value[8:]) if year_first else (value[6:], second, first)
    try:
        day = date(*map(int, order))
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    days = _days(day.day > 12)
    moved = days[permute(bisect_left(days, day), len(days), key, "late date" if day.day > 12 else "date", invert)]
    return moved.isoformat() if year_first else _refill(value, moved.strftime("%m%d%Y" if month_first else "%d%m%Y"))


def _ssn(value: str, key: bytes, invert: bool) -> str | None:
    valid = lambda v: v[:3] not in ("000", "666") and v[0] != "9" and v[4:6] != "00" and v[7:] != "0000"
    if not valid(value):
        return None
    while True:  # walk the permutation to the next valid number
        value = _digits(value, key, "ssn", invert)
        if valid(value):
            return value


def _letters_and_digits(value: str, key: bytes, tweak: str, invert: bool) -> str:
    """The value with its letters and digits permuted among those of the same kinds."""
    code, size = 0, 1
    kinds = [10 if c.isdigit() else 26 if c.isalpha() else 1 for c in value]
    for c, n in zip(value, kinds):
        code = code * n + (int(c) if n == 10 else _ALPHABET.index(c.lower()) if n == 26 else 0)
        size *= n
    code, out = permute(code, size, key, tweak + "".join(map(str, kinds)), invert), []
    for c, n in zip(reversed(value), reversed(kinds)):
        code, k = divmod(code, n)
        letter = str(k) if n == 10 else _ALPHABET[k] if n == 26 else c
        out.append(letter.upper() if c.isupper() else letter)
    return "".join(reversed(out))


def _email(value: str, key: bytes, invert: bool) -> str:
    """The domain stays. Very long names are permuted in parts."""
    name, _, domain = value.partition("@")
    return "".join(_letters_and_digits(name[k : k + 64], key, "email", invert) for k in range(0, len(name), 64)) + "@" + domain


def _iban_rest(value: str) -> int:
    """The account number as a number, modulo 97; 1 if its check digits are right."""
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97


def _iban(value: str, key: bytes, invert: bool) -> str | None:
    """Another account in the same country, with right check digits."""
    plain = value.replace(" ", "")
    if _iban_rest(plain) != 1:
        return None
    moved = _letters_and_digits(plain[4:], key, f"iban{plain[:2]}", invert)
    new = iter(f"{plain[:2]}{98 - _iban_rest(plain[:2] + '00' + moved):02d}{moved}")
    return "".join(c if c == " " else next(new) for c in value)


def _ipv6(value: str, key: bytes, invert: bool) -> str | None:
    """Another address with as many digits in each group, in lower case."""
    try:
        IPv6Address(value)
    except ValueError:
        return None
    digits = value.replace(":", "")
    if sum(map(bool, value.split(":"))) < 3:  # a::b is also how programs write names
        return None
    new = iter(f"{permute(int(digits, 16), 16 ** len(digits), key, f'ipv6{len(digits)}', invert):0{len(digits)}x}")
    return "".join(c if c == ":" else next(new) for c in value)


def _phone(value: str, key: bytes, invert: bool) -> str:
    """The zero before a number dialled within its country stays."""
    return "0" + _digits(value[1:], key, "phone", invert) if value[0] == "0" else _digits(value, key, "phone", invert)


@lru_cache(maxsize=100_000)
def pseudonym(kind: str, value: str, key: bytes, invert: bool = False) -> str | None:
    """The pseudonym of a value, or None if it is not valid for its kind."""
    change = {"email": _email, "iban": _iban, "ip": _ip, "ipv6": _ipv6, "date": _date, "ssn": _ssn, "card": _card, "phone": _phone}
    return change[kind](value, key, invert)


def _lettered(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of what may be an e-mail address, account number or IPv6 address, in order."""
    found, at = [], text.find("@")
    while at >= 0:
        start, behind = at, found[-1][1] if found else 0
        while start > behind and text[start - 1] in _NAME_BYTES:
            start -= 1
        while start < at and text[start] in "._%+-":
            start += 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            found.append((start, domain.end(), "email"))
        at = text.find("@", at + 1)
    for m in _IBAN.finditer(text):
        size, end = IBAN_LENGTHS.get(m[0][:2], 0), m.end()
        left = size - 4
        while left > 0 and end < len(text) and (text[end].isalnum() or text[end] == " "):
            left -= text[end] != " "
            end += 1
        if size and not left and not text[end : end + 1].isalnum() and text[m.start() : end].isascii():
            found.append((m.start(), end, "iban"))
    if text.count(":") > 1:
        found += [(m.start(), m.end(), "ipv6") for m in _IPV6.finditer(text)]
    return sorted(found)


def pseudonymize_text(text: str, key: bytes) -> tuple[str, list[dict]]:
    """The text with pseudonyms, and the spans that they take in it."""
    parts, spans, at, size, begin = [], [], 0, 0, 0
    lettered = deque(_lettered(text))
    number = _FOUND_NUMBERS.search(text)
    while lettered or number:
        if lettered and (not number or lettered[0][0] <= number.start()):
            start, end, kind = lettered.popleft()
            if start < begin:
                continue
        else:
            kind, start, end = number.lastgroup, number.start(), number.end()
            if kind == "card":
                end = _issued_card(text, start)
            elif kind == "phone":
                end = start + _phone_end(number[0])
        new = pseudonym(kind, text[start:end], key) if end else None
        if new is None:  # another value may start within this one
            begin = begin if number and start < number.start() else start + 1
        else:
            parts += (text[at:start], new)
            size += start - at
            spans.append({"kind": kind, "start": size, "end": size + len(new)})
            size, at, begin = size + len(new), end, end
        if number and number.start() < begin:
            number = _FOUND_NUMBERS.search(text, begin)
    return "".join((*parts, text[at:])), spans


def pseudonymize(text: Column, key: str) -> Column:
    """Struct of the text with personal data replaced, and the places of the pseudonyms. Null stays null."""
    secret = key.encode()
    kind = pa.struct([
        ("text", pa.string()),
        ("spans", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))),
    ])

    def replace(texts: pa.Array) -> pa.Array:
        found = ((None, []) if t is None else pseudonymize_text(t, secret) for t in texts.to_pylist())
        return pa.array([{"text": new, "spans": spans} for new, spans in found], kind)

    return arrow_udf(replace, PSEUDONYMIZED)(text)


def pseudonymize_documents(docs: DataFrame, key: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's id, its text with pseudonyms, and their spans."""
    return docs.select(F.col(doc_id), pseudonymize(F.col(text), key).alias("p")).select(doc_id, "p.*")
