"""Secrets in texts: passwords, access keys, long hexadecimal strings and
tokens that carry a checksum of their own.

A regular expression for every kind of secret would be tried at every
character. Instead an automaton finds all keywords that a secret can begin
with in one pass, and expressions are tried only where one was found.
Hexadecimal strings have no keyword: as one of 32 digits or more covers a
whole aligned block of 16 characters, only blocks made of digits are looked
at. A token whose format holds a checksum counts only if that is right, so
look-alikes are not reported.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Digits of the encodings that tokens are written in.
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "QPZRY9X8GF2TVDW0S3JN54KHCE6MUA7L"
#: The coefficients of the Bech32 checksum's generator.
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"


def crc_token(match: re.Match) -> bool:
    """The last six digits are the CRC-32 of those before them, in base 62."""
    value, digits = zlib.crc32(match[1]), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits.encode() == match[2]


def wallet_key(match: re.Match) -> bool:
    """The last four of 82 bytes, in base 58, are those that a double SHA-256 of the others begins with."""
    value = 0
    for c in match[0].decode():
        value = value * 58 + BASE58.index(c)
    if value >> 8 * 82:
        return False
    data = value.to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def bech32_key(match: re.Match) -> bool:
    """The checksum over prefix and digits leaves 1."""
    prefix, _, digits = match[0].decode().rpartition("1")
    check = 1
    prefix = prefix.lower().encode()
    for value in [*(c >> 5 for c in prefix), 0, *(c & 31 for c in prefix), *map(BECH32.index, digits)]:
        top, check = check >> 25, (check & 0x1FFFFFF) << 5 ^ value
        for i, factor in enumerate(BECH32_GENERATOR):
            check ^= factor if top >> i & 1 else 0
    return check == 1


@dataclass(frozen=True)
class Rule:
    """A kind of secret: every match of ``pattern`` begins with a keyword (in
    lower case here, none within another), and counts if ``valid`` says so."""

    kind: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    valid: Callable[[re.Match], bool]


HEX = "hex"
RULES = (
    Rule("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"),
         re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
         lambda m: len(m[1]) >= 8),
    Rule("access", ("akia",), re.compile(rb"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    Rule("crc_token", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
         re.compile(rb"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])"), crc_token),
    Rule("wallet_key", ("xprv",), re.compile(rb"xprv[1-9A-HJ-NP-Za-km-z]{107}(?![0-9A-Za-z])"), wallet_key),
    Rule("age_key", ("age-secret-key-1",),
         re.compile(rb"AGE-SECRET-KEY-1[AC-HJ-NP-Z02-9]{58}(?![0-9A-Za-z])"), bech32_key),
)
#: Kinds in the order in which secrets that start together are listed.
KINDS = ("assign", "access", HEX, "crc_token", "wallet_key", "age_key")

_HEX_RUN = re.compile(rb"[0-9a-f]+")
_IS_HEX = np.zeros(256, bool)
_IS_HEX[list(b"0123456789abcdef")] = True
LEAST_HEX, BLOCK = 32, 16


def hex_runs(data: bytes) -> Iterator[tuple[int, int]]:
    """Start and end of every run of at least ``LEAST_HEX`` hexadecimal digits."""
    whole = len(data) // BLOCK
    inside = _IS_HEX[np.frombuffer(data, np.uint8, whole * BLOCK)].reshape(whole, BLOCK).all(axis=1)
    end = 0
    for block in np.flatnonzero(inside).tolist():
        start = block * BLOCK
        if start < end:
            continue
        # The block before is no run's, so at most its last digits belong to this one.
        while start > 0 and _IS_HEX[data[start - 1]]:
            start -= 1
        end = _HEX_RUN.match(data, start).end()
        if end - start >= LEAST_HEX:
            yield start, end


class Scanner:
    """Finds the secrets of one text; built once per task."""

    def __init__(self) -> None:
        self.keywords = ahocorasick.Automaton()
        for number, rule in enumerate(RULES):
            for keyword in rule.keywords:
                self.keywords.add_word(keyword, (number, len(keyword)))
        self.keywords.make_automaton()

    def __call__(self, data: bytes) -> list[dict]:
        """Secrets in UTF-8 text by start, then kind; places count code points."""
        found = [(start, HEX, end) for start, end in hex_runs(data)]
        after = [0] * len(RULES)
        # Latin-1 has one character per byte, so places in it are places in the data.
        for last, (number, length) in self.keywords.iter(data.lower().decode("latin-1")):
            start = last + 1 - length
            if start < after[number]:
                continue
            match = RULES[number].pattern.match(data, start)
            if match:
                after[number] = match.end()
                if RULES[number].valid(match):
                    found.append((start, RULES[number].kind, match.end()))
        if not found:
            return []
        if not data.isascii():
            begins = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80
            points = np.append(0, np.cumsum(begins, dtype=np.int64))
            found = [(int(points[start]), kind, int(points[end])) for start, kind, end in found]
        found.sort(key=lambda f: (f[0], KINDS.index(f[1])))
        return [{"kind": kind, "start": start, "end": end} for start, kind, end in found]


def find_secrets(text: Column) -> Column:
    """The secrets of a text column as an array of ``kind``, ``start`` and
    ``end`` (in characters, exclusive), by start.

    Secrets of one kind never overlap; those of different kinds may. Texts are
    read whole, whatever their length; a null or empty text has none."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scan = Scanner()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            yield pa.array([scan(data.as_py() or b"") for data in batch.cast(pa.binary())], kind)

    return F.arrow_udf(run, SPANS)(text)


def describe(spans: Column) -> Column:
    """Secrets as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask(text: Column, spans: Column, sign: str = "*") -> Column:
    """The text with every character of a secret replaced by ``sign``; its
    length stays. A null text stays null."""
    return F.aggregate(spans, text, lambda out, s: F.concat(
        F.substring(out, F.lit(1), s["start"].cast("int")),
        F.repeat(F.lit(sign), (s["end"] - s["start"]).cast("int")),
        F.substring(out, (s["end"] + 1).cast("int"), F.length(out))))
