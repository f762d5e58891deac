"""Pseudonyms for personal data that keep each value's format.

Card numbers, phone numbers, IP addresses, dates and e-mail names are found by
pattern and validated (check digit, octets, calendar). Each is then read as a
number in the range of its format and sent through a keyed Feistel permutation
of that range. The result is valid in the same format, equal values get equal
pseudonyms in every document, and only the key leads back.
"""

from __future__ import annotations

import datetime
import hashlib
import re

import numpy as np
from pyspark.sql import DataFrame

from .text import add_columns

ROUNDS = 8
_FIRST_DAY, _LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()

EMAIL = re.compile(r"(?<![\w.+-])([A-Za-z0-9._+-]{1,64})(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)")
NUMBER = re.compile(r"""
    (?<![\w.])(?:
      (?P<date>\d{4}-\d\d-\d\d)
    | (?P<ip>\d{1,3}(?:\.\d{1,3}){3})
    | (?P<phone>\+\d{1,3}[ -]?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,4})
    | (?P<national>\(\d{3,5}\)[ -]?\d{3,4}[ -]?\d{3,4}|\d{3}[ .-]\d{3}[ .-]\d{4}|0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4})
    | (?P<card>\d(?:[ -]?\d){12,18})
    )(?:(?![\w]|\.\d)|(?<=-\d\d)(?=T\d\d))""", re.X | re.A)


# Country codes of one and two digits; all others have three.
SHORT_CODES = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}|)")


def permuted(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of ``range(size)``: Feistel rounds over its bits, repeated while outside the range."""
    bits = max(2, (size - 1).bit_length())
    low = bits // 2
    low_mask, high_mask = (1 << low) - 1, (1 << (bits - low)) - 1
    while True:
        a, b = value >> low, value & low_mask
        for r in range(ROUNDS):
            half = b if r % 2 == 0 else a
            mix = int.from_bytes(hashlib.blake2b(f"{kind}:{size}:{r}:{half}".encode(), key=key, digest_size=16).digest(), "big")
            if r % 2 == 0:
                a ^= mix & high_mask
            else:
                b ^= mix & low_mask
        value = a << low | b
        if value < size:
            return value


def check_digit(digits: str) -> int:
    """The Luhn digit that completes ``digits``."""
    total = sum(sum(divmod(int(c) * (2 - i % 2), 10)) for i, c in enumerate(reversed(digits)))
    return -total % 10


def _refilled(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in shape)


def _number(found: re.Match, key: bytes) -> str:
    kind, text = found.lastgroup, found.group()
    digits = re.sub(r"\D", "", text)
    if kind == "date":
        try:
            day = datetime.date.fromisoformat(text).toordinal()
        except ValueError:
            return text
        if not _FIRST_DAY <= day <= _LAST_DAY:
            return text
        return datetime.date.fromordinal(
            _FIRST_DAY + permuted(day - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, key, kind)).isoformat()
    if kind == "ip":
        parts = [int(p) for p in text.split(".")]
        if max(parts) > 255:
            return text
        return ".".join(map(str, permuted(int.from_bytes(bytes(parts), "big"), 1 << 32, key, kind).to_bytes(4, "big")))
    if kind in ("phone", "national"):
        # What stands before a person's own number stays: the country code, or the 0 in its place.
        before = SHORT_CODES.match(text).group() if kind == "phone" else "0" if text[0] == "0" else ""
        own = digits[len(before.lstrip("+")):]
        return before + _refilled(text[len(before):], f"{permuted(int(own), 10 ** len(own), key, 'phone'):0{len(own)}d}")
    if check_digit(digits[:-1]) != int(digits[-1]):
        # Other numbers may stand beside the card: its date, its code, a count.
        borders = [m.start() for m in re.finditer("[ -]", text)]
        for a, b in sorted(((a, b) for a in [0, *(x + 1 for x in borders)] for b in [*borders, len(text)]), key=lambda x: x[0] - x[1]):
            part = re.sub(r"\D", "", text[a:b])
            if len(part) >= 13 and check_digit(part[:-1]) == int(part[-1]):
                return text[:a] + _card(text[a:b], part, key) + text[b:]
        return text
    return _card(text, digits, key)


def _card(text: str, digits: str, key: bytes) -> str:
    n = len(digits) - 1
    body = f"{permuted(int(digits[:-1]), 10 ** n, key, "card"):0{n}d}"
    return _refilled(text, body + str(check_digit(body)))


def _email(found: re.Match, key: bytes) -> str:
    """The name's letters and digits change within their kind; the mail domain stays."""
    name, size, value = found.group(1), 1, 0
    for c in name:
        if c.isalnum():
            base = 10 if c.isdigit() else 26
            value, size = value * base + (int(c) if c.isdigit() else ord(c.lower()) - 97), size * base
    if size == 1:
        return found.group()
    value, out = permuted(value, size, key, "email" + re.sub("[a-zA-Z]", "a", re.sub(r"\d", "0", name))), []
    for c in reversed(name):
        if c.isalnum():
            value, digit = divmod(value, 10 if c.isdigit() else 26)
            c = str(digit) if c.isdigit() else chr((65 if c.isupper() else 97) + digit)
        out.append(c)
    return "".join(reversed(out)) + found.group(2)


def pseudonymised(text: str, key: bytes) -> tuple[str, int]:
    """The text with pseudonyms, and how many values changed."""
    changed = 0

    def put(make):
        def replace(found: re.Match) -> str:
            nonlocal changed
            new = make(found, key)
            changed += new != found.group()
            return new
        return replace

    if "@" in text:
        text = EMAIL.sub(put(_email), text)
    return NUMBER.sub(put(_number), text), changed


def pseudonymise(docs: DataFrame, key: str, text: str = "text", out: str = "safe_text", count: str = "n_values",
                 keep: list[str] | None = None) -> DataFrame:
    """``docs`` with each whole text's pseudonymised form and the number of values replaced.

    ``key`` is the secret; the same key gives the same pseudonyms in every run.
    NULL counts as empty. ``keep`` names the columns to carry along (default: all);
    ``out`` and ``count`` must not be among them.
    """
    secret = hashlib.sha256(key.encode()).digest()

    def compute(data: np.ndarray, offsets: np.ndarray) -> list:
        raw = data.tobytes()
        made = [pseudonymised(raw[a:b].decode("utf-8", "replace"), secret) for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
        return [[t for t, _ in made], [n for _, n in made]]

    return add_columns(docs, text, f"`{out}` string, `{count}` int", compute, keep)
