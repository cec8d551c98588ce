"""All keys, tokens and passwords in this module are fake test values and grant no access."""

import base64
import json
import random
import textwrap

import pytest

from millrace.llm.secret_scan import PATTERN_KINDS, find_secrets, redact_secrets, scan
from tests.llm import by_hand
from tests.llm.corpora import edge_case_documents, create_documents_df
from tests.support import to_multiset


def random_bytes(size):
    return random.Random(size).randbytes(size)


def encode_der(tag, *parts):
    content = b"".join(parts)
    size = len(content)
    length = bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2, "big")
    return bytes([tag]) + length + content


def encode_ssh_strings(*parts):
    return b"".join(len(part).to_bytes(4, "big") + part for part in parts)


def b64(data):
    return base64.b64encode(data).decode()


def encode_pem(data, label="PRIVATE KEY", headers=()):
    lines = [f"-----BEGIN {label}-----", *headers, *textwrap.wrap(b64(data), 64)]
    return "\n".join([*lines, f"-----END {label}-----"])


def build_jwt(header, signature_bytes):
    parts = [
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        random_bytes(signature_bytes),
    ]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


ALGORITHM_IDENTIFIER = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
RSA = encode_der(
    0x30,
    encode_der(2, b"\0"),
    *(encode_der(2, random_bytes(40 + number)) for number in range(8)),
)
EC_PRIVATE_KEY = encode_der(
    0x30,
    encode_der(2, b"\1"),
    encode_der(4, random_bytes(32)),
    encode_der(0xA0, encode_der(6, random_bytes(8))),
)
PKCS8_PRIVATE_KEY = encode_der(
    0x30,
    encode_der(2, b"\0"),
    ALGORITHM_IDENTIFIER,
    encode_der(4, encode_der(4, random_bytes(32))),
)
OPENSSH = b"openssh-key-v1\0" + encode_ssh_strings(b"none", b"none", b"") + b"\0\0\0\1"
OPENSSH += encode_ssh_strings(random_bytes(51), random_bytes(136))
CIPHER_HEADERS = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B2C3D", ""]


def find_validated_secrets(text):
    return [
        (kind, text[start:end])
        for kind, start, end in scan(text)
        if kind not in PATTERN_KINDS
    ]


@pytest.mark.parametrize(
    "kind, secret",
    [
        ("rsa_key", encode_pem(RSA, "RSA PRIVATE KEY")),
        ("rsa_key", encode_pem(RSA).replace("\n", "\\n")),
        ("rsa_key", "\r\n".join(textwrap.wrap(b64(RSA), 76))),
        ("ec_key", b64(EC_PRIVATE_KEY)),
        ("ec_key", EC_PRIVATE_KEY.hex().upper()),
        ("pkcs8_key", b64(encode_pem(PKCS8_PRIVATE_KEY).encode())),
        (
            "encrypted_key",
            encode_pem(
                encode_der(0x30, ALGORITHM_IDENTIFIER, encode_der(4, random_bytes(64)))
            ),
        ),
        (
            "encrypted_key",
            encode_pem(random_bytes(96), "RSA PRIVATE KEY", CIPHER_HEADERS),
        ),
        ("openssh_key", encode_pem(OPENSSH, "OPENSSH PRIVATE KEY")),
        ("signed_token", build_jwt({"alg": "HS256", "typ": "JWT"}, 32)),
        ("signed_token", build_jwt({"alg": "RS256"}, 256).encode().hex()),
    ],
)
def test_reports_well_formed_secrets_with_exact_span(kind, secret):
    assert find_validated_secrets(f"é😀 key={secret}\nand more") == [(kind, secret)]


@pytest.mark.parametrize(
    "look_alike",
    [
        encode_pem(random_bytes(300)),
        encode_pem(RSA[:-1]),
        b64(RSA + b"\0"),
        b64(EC_PRIVATE_KEY[:-9] + b"\x07" + EC_PRIVATE_KEY[-8:]),
        encode_pem(
            encode_der(0x30, ALGORITHM_IDENTIFIER, encode_der(3, random_bytes(33))),
            "PUBLIC KEY",
        ),
        encode_pem(OPENSSH[:-3], "OPENSSH PRIVATE KEY"),
        build_jwt({"alg": "HS256"}, 33),
        build_jwt({"alg": "none"}, 32),
        build_jwt(["alg", "HS256"], 32),
        random_bytes(200).hex(),
        "-----BEGIN X-----" * 5_000 + "e" * 200_000,
    ],
    ids=lambda text: text[:20],
)
def test_ignores_key_and_token_lookalikes(look_alike):
    assert find_validated_secrets(f"a {look_alike} b") == []


def test_pattern_matching_agrees_with_reference_on_edge_cases(spark):
    parts = [
        "Token",
        "api_key",
        "passſword",
        "toKen",
        "=",
        '": "',
        " ",
        "AKIA",
        "😀",
        "\n",
    ]
    parts += ["0123abcd", "QRSTUV7", "x.y/"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(2_000)]
    rows = [*enumerate(texts), *edge_case_documents()]
    results = find_secrets(create_documents_df(spark, rows)).collect()
    assert len(results) == len(rows)
    assert all(row.secrets == by_hand.pattern_matches(row.text) for row in results)
    assert {secret.kind for row in results for secret in row.secrets} == set(
        PATTERN_KINDS
    )


def test_redaction_merges_overlapping_secrets_and_preserves_other_text(spark):
    text = f"é token = '{'ab12' * 5}' and\n{encode_pem(RSA)}"
    redacted = redact_secrets(
        create_documents_df(spark, [(1, text), *edge_case_documents()]), "#"
    )
    assert to_multiset(redacted) == to_multiset(
        create_documents_df(spark, [(1, "é #' and\n#"), *edge_case_documents()])
    )


def test_empty_input(spark):
    assert find_secrets(create_documents_df(spark, [])).collect() == []
