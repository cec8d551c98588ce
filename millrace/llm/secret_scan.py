"""Secret detection and redaction. Private keys and signed tokens are reported only if they parse."""

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.key_formats import (
    decode_base64,
    is_signed_token,
    detect_private_key_type,
)
from millrace.llm.tasks import Columns, map_texts

# Secrets detected by regex alone, as (pattern, capture group, minimum length of that group).
_ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERN_KINDS = {
    "assign": (re.compile(_ASSIGNMENT, re.ASCII), 2, 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile("[0-9a-f]{16,}"), 0, 16),
}

_LINE_BREAK = r"[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t]*"
_PEM_BLOCK = re.compile(
    r"-----BEGIN ([A-Z0-9 ]+)-----((?:[^-]|-(?!----))*+)-----END \1-----"
)
_PEM_WHITESPACE = re.compile(r"\s+|\\[rn]")
_CIPHER_HEADER = re.compile(
    r"(?s).*?Proc-Type: 4,ENCRYPTED.{1,16}DEK-Info: [\w-]+,[0-9A-Fa-f]+"
)
_JWT_PATTERN = re.compile(
    r"(?<![\w-])(?=((e[\w-]{14,})\.([\w-]+)\.([\w-]{43,})))", re.ASCII
)
_BASE64_LINES = re.compile(rf"[\w+/-]{{40,}}(?:{_LINE_BREAK}[\w+/-]{{40,}})*", re.ASCII)
_BASE64_LAST_LINE = re.compile(rf"(?:{_LINE_BREAK}[\w+/-]+)?=*", re.ASCII)
_BASE64_RUN = re.compile(r"[\w+/-]{40,}=*", re.ASCII)
_HEX_RUN = re.compile("[0-9A-Fa-f]{64,}")
_MAX_DECODE_DEPTH = 3

# Every secret contains a match for this pattern, so a vectorized Arrow scan can skip most texts.
_PREFILTER_PATTERN = (
    f"{_ASSIGNMENT}|AKIA|-----BEGIN|[0-9a-f]{{16}}|[A-Za-z0-9+/_-]{{40}}"
)
_SECRETS_SCHEMA = "secrets array<struct<kind: string, start: long, end: long>>"


class Secret(NamedTuple):
    """A detected secret and its span in code points, end exclusive."""

    kind: str
    start: int
    end: int


def find_secrets(documents: DataFrame) -> DataFrame:
    """Add a ``secrets`` array of (``kind``, ``start``, ``end``) code point spans, sorted by start.

    The kinds ``assign`` (spanning the name and the value), ``access`` and ``hex`` are regex matches.
    All others are validated: a PEM block or a base64 or hex string must decode to a DER or OpenSSH
    private key with consistent nested lengths, or to text containing a validated secret. A
    ``signed_token`` needs a JSON header naming an algorithm and a signature of the matching size.

    Each row is scanned in full and independently, with no shuffle. Null text has no secrets. An
    existing ``secrets`` column is replaced and all other columns are preserved. Spans of different
    kinds may overlap.
    """
    return documents.withColumn(
        "secrets", map_texts(_scan_batch, _SECRETS_SCHEMA, "text")["secrets"]
    )


def redact_secrets(documents: DataFrame, marker: str = "[SECRET]") -> DataFrame:
    """Replace each contiguous region reported by :func:`find_secrets` with ``marker``.

    All rows and other columns are preserved. Null text and text without secrets are unchanged.
    """
    redacted = map_texts(partial(_redact_batch, marker), "text string", "text")["text"]
    return documents.withColumn("text", F.coalesce(redacted, "text"))


def scan(text: str) -> list[Secret]:
    """Return the secrets in ``text``, sorted by start offset with regex matches first on ties."""
    pattern_secrets = [
        Secret(kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERN_KINDS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    return sorted(
        [*pattern_secrets, *_find_validated_secrets(text, _MAX_DECODE_DEPTH)],
        key=lambda secret: secret.start,
    )


def _scan_batch(texts: list[bytes]) -> Columns:
    candidate_mask = pc.match_substring_regex(
        pa.array(texts, pa.large_binary()), _PREFILTER_PATTERN
    )
    texts_with_flags = zip(texts, candidate_mask.to_pylist())
    return {
        "secrets": [
            scan(text.decode()) if is_candidate else []
            for text, is_candidate in texts_with_flags
        ]
    }


def _redact_batch(marker: str, texts: list[bytes]) -> Columns:
    def redact(text: str, secrets: list[Secret]) -> str:
        parts, cursor = [], 0
        for secret in secrets:
            if secret.start > cursor or not parts:
                parts.append(text[cursor : secret.start])
            cursor = max(cursor, secret.end)
        return marker.join([*parts, text[cursor:]])

    scan_results = zip(texts, _scan_batch(texts)["secrets"])
    return {
        "text": [
            redact(text.decode(), secrets) if secrets else None
            for text, secrets in scan_results
        ]
    }


def _find_validated_secrets(text: str, remaining_depth: int) -> list[Secret]:
    """Return the validated keys and tokens in ``text``, excluding spans nested inside another."""
    secrets = [
        Secret("signed_token", *match.span(1))
        for match in _JWT_PATTERN.finditer(text)
        if is_signed_token(*match.groups()[1:])
    ]
    for match in _PEM_BLOCK.finditer(text):
        cipher_header = _CIPHER_HEADER.match(match[2])
        body = _PEM_WHITESPACE.sub(
            "", match[2][cipher_header.end() if cipher_header else 0 :]
        )
        data = decode_base64(body) if body.isascii() else b""
        is_encrypted = cipher_header and len(data) >= 32 and len(data) % 8 == 0
        if kind := "encrypted_key" if is_encrypted else detect_private_key_type(data):
            secrets.append(Secret(kind, *match.span()))
    for start, end, data in _decode_runs(text):
        kind = detect_private_key_type(data)
        if not kind and remaining_depth > 1 and data.isascii():
            nested_secrets = _find_validated_secrets(data.decode(), remaining_depth - 1)
            kind = nested_secrets[0].kind if nested_secrets else None
        if kind:
            secrets.append(Secret(kind, start, end))

    outermost: list[Secret] = []
    for secret in sorted(secrets, key=lambda secret: (secret.start, -secret.end)):
        if not outermost or secret.end > outermost[-1].end:
            outermost.append(secret)
    return outermost


def _decode_runs(text: str) -> Iterator[tuple[int, int, bytes]]:
    for match in _HEX_RUN.finditer(text):
        if len(match[0]) % 2 == 0:
            yield *match.span(), bytes.fromhex(match[0])
    spans = {match.span() for match in _BASE64_RUN.finditer(text)}
    # A short line after wrapped base64 may be its last line or unrelated text, so try both spans.
    for match in _BASE64_LINES.finditer(text):
        last_line = _BASE64_LAST_LINE.match(text, match.end())
        spans |= {match.span(), (match.start(), last_line.end())}
    for start, end in sorted(spans):
        yield start, end, decode_base64(_PEM_WHITESPACE.sub("", text[start:end]))
