"""Secrets in texts: plain patterns, and keys and tokens confirmed by what their characters decode to.

Random-looking base64 or hex is mostly harmless. So a candidate is decoded first, and reported only if
the bytes have the structure of a secret: nested lengths that add up to a private key, or a
header that names a signature.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.tables import read_table

#: Plain patterns by kind, with the group whose length counts and its least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
#: Kinds of confirmed secrets: private keys, and signed tokens.
CONFIRMED = ("key", "signed")

# A key's outermost sequence starts with the byte 0x30, so with an M in base64 and 30 in hex. Lines may be wrapped.
_BASE64_KEY = re.compile(r"(?<![A-Za-z0-9+/=_-])(?:M|b3BlbnNzaC1rZXktdjEA)[A-Za-z0-9+/]{30,}(?:\r?\n[A-Za-z0-9+/]+)*={0,2}")
_HEX_KEY = re.compile(r"(?<![0-9A-Za-z])30[0-9A-Fa-f]{60,}")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_.-])e[wy][A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
_OPENSSH = b"openssh-key-v1\0"

_INTEGER, _OCTETS, _IDENTIFIER, _SEQUENCE = 2, 4, 6, 0x30


def _fields(data: bytes, start: int, end: int) -> list[tuple[int, int, int]] | None:
    """(tag, start, end) of the encoded values that fill ``data`` from ``start`` to ``end``, or None if they don't."""
    fields = []
    while start < end:
        if start + 2 > end:
            return None
        tag, size, start = data[start], data[start + 1], start + 2
        if size & 0x80:
            n = size & 0x7F
            if not 1 <= n <= 4 or start + n > end:
                return None
            size, start = int.from_bytes(data[start:start + n], "big"), start + n
        if start + size > end:
            return None
        fields.append((tag, start, start + size))
        start += size
    return fields


def _outer_length(data: bytes) -> int | None:
    """Bytes of the sequence at the start of ``data``, with its header, or None if it isn't whole."""
    n = data[1] & 0x7F if data[1] & 0x80 else 0
    length = 2 + n + (int.from_bytes(data[2:2 + n], "big") if n else data[1])
    return length if n <= 4 and data[0] == _SEQUENCE and length <= len(data) else None


def encoded_key_length(data: bytes) -> int | None:
    """Bytes of the private key at the start of ``data``, or None if there is none.

    Known are plain and encrypted key containers, keys of RSA, DSA and elliptic curves on their own, and
    OpenSSH's own format.
    """
    if data.startswith(_OPENSSH):
        at = len(_OPENSSH)
        for field in range(6):  # cipher, derivation, its options, number of keys, public key, private keys
            size = int.from_bytes(data[at:at + 4], "big")
            at += 4 if field == 3 else 4 + size
            if at > len(data):
                return None
        return at
    length = _outer_length(data) if len(data) > 2 else None
    if length is None:
        return None
    top = _fields(data, 0, length)
    parts = _fields(data, *top[0][1:]) if top else None
    if not parts:
        return None
    tags = [tag for tag, _, _ in parts]

    def names_algorithm(part: tuple[int, int, int]) -> bool:
        inner = _fields(data, *part[1:])
        return bool(inner) and inner[0][0] == _IDENTIFIER

    container = tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS] and names_algorithm(parts[1])
    encrypted = tags == [_SEQUENCE, _OCTETS] and names_algorithm(parts[0])
    numbers = set(tags) == {_INTEGER} and len(tags) in (6, 9)
    curve = tags[:2] == [_INTEGER, _OCTETS] and all(tag in (0xA0, 0xA1) for tag in tags[2:])
    return length if container or encrypted or numbers or curve else None


def _base64_end(text: str, start: int, n_bytes: int) -> int:
    """Where the characters that encode ``n_bytes`` bytes from ``start`` on end, wrapped lines and padding included."""
    end, left = start, -(-4 * n_bytes // 3)
    while left:
        left -= text[end] not in "\r\n"
        end += 1
    while end < len(text) and text[end] == "=":
        end += 1
    return end


def _json_object(part: str) -> dict | None:
    try:
        value = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def confirmed_secrets(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of private keys and signed tokens in ``text``."""
    for found in _BASE64_KEY.finditer(text):
        characters = re.sub(r"[\r\n=]", "", found[0])
        data = binascii.a2b_base64(characters[:len(characters) // 4 * 4] if len(characters) % 4 == 1
                                   else characters + "=" * (-len(characters) % 4))
        length = encoded_key_length(data)
        if length:
            yield "key", found.start(), _base64_end(text, found.start(), length)
    for found in _HEX_KEY.finditer(text):
        length = encoded_key_length(bytes.fromhex(found[0][:len(found[0]) // 2 * 2]))
        if length:
            yield "key", found.start(), found.start() + 2 * length
    for found in _SIGNED.finditer(text):
        header, payload, _ = found[0].split(".")
        names = _json_object(header)
        if names and isinstance(names.get("alg"), str) and ("enc" in names or _json_object(payload) is not None):
            yield "signed", found.start(), found.end()


def secrets_in(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in ``text``, in code points, by start and then by kind as listed."""
    kinds = [*PATTERNS, *CONFIRMED]
    found = [(kind, match.start(), match.end()) for kind, (pattern, group, least) in PATTERNS.items()
             for match in pattern.finditer(text) if match.end(group) - match.start(group) >= least]
    return sorted([*found, *confirmed_secrets(text)], key=lambda secret: (secret[1], kinds.index(secret[0]), secret[2]))


SECRETS = "array<struct<kind: string, start: int, end: int>>"


def with_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``secrets``: kind, start and end (exclusive, in code points) of each secret in ``text``.

    All rows and other columns stay, repeated rows and null keys too; a column named ``secrets`` is replaced. Null
    and empty texts have none. Secrets of different kinds may overlap.
    """
    scan = F.pandas_udf(lambda texts: texts.map(lambda text: [
        dict(zip(("kind", "start", "end"), secret)) for secret in secrets_in(text)]), SECRETS)
    return docs.withColumn("secrets", scan(F.coalesce("text", F.lit(""))))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: how many of each plain kind, a digest of those, and all places."""
    docs = with_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    joined = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return docs.select("doc_id", *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS],
                       F.sha2(joined(of_kind(*PATTERNS)), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
