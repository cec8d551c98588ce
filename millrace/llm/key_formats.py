"""Structural validation of private keys and signed JSON Web Tokens (JWTs)."""

import base64
import binascii
import json
import re

# DER tags, and the sequence of field tags for each private key type (RFC 8017, 5915 and 5958).
_INTEGER = b"\x02"
_OCTETS = b"\x04"
_OBJECT_ID = b"\x06"
_SEQUENCE = b"\x30"
_KEY_LAYOUTS = {
    "rsa_key": re.compile(_INTEGER * 9 + _SEQUENCE + b"?"),
    "dsa_key": re.compile(_INTEGER * 6),
    "ec_key": re.compile(_INTEGER + _OCTETS + b"\xa0?\xa1?"),
    "pkcs8_key": re.compile(_INTEGER + _SEQUENCE + _OCTETS + b"\xa0?[\x81\xa1]?"),
    "encrypted_key": re.compile(_SEQUENCE + _OCTETS),
}
_OPENSSH_MAGIC = b"openssh-key-v1\0"
_MIN_KEY_BYTES = 16

# Valid signature lengths in bytes for each JWT algorithm (RFC 7518 and 8037).
_SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **dict.fromkeys(
        ["RS256", "RS384", "RS512", "PS256", "PS384", "PS512"], range(64, 2049)
    ),
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe Base64 with optional padding. Return empty bytes on failure."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(unpadded + "=" * (-len(unpadded) % 4), altchars="-_")
    except binascii.Error:
        return b""


def detect_private_key_type(data: bytes) -> str | None:
    """Return the key type if ``data`` is exactly one private key, otherwise None.

    Certificates and public keys are also well-formed, but are excluded as they are not secrets.
    """
    if data.startswith(_OPENSSH_MAGIC):
        return "openssh_key" if _is_openssh_body(data[len(_OPENSSH_MAGIC) :]) else None
    outer = _parse_der_fields(memoryview(data)) if data.startswith(_SEQUENCE) else None
    if not outer or len(outer) > 1 or not _has_valid_der_lengths(outer[0][1]):
        return None
    fields = _parse_der_fields(outer[0][1])
    tags = bytes(tag for tag, _ in fields)
    key_type = next(
        (name for name, layout in _KEY_LAYOUTS.items() if layout.fullmatch(tags)), None
    )
    if not key_type or max(len(content) for _, content in fields) < _MIN_KEY_BYTES:
        return None
    has_version = key_type == "encrypted_key" or fields[0][1] in (b"\0", b"\1")
    algorithms = [content for tag, content in fields[:2] if tag == _SEQUENCE[0]]
    return (
        key_type
        if has_version and all(alg[:1] == _OBJECT_ID for alg in algorithms)
        else None
    )


def is_signed_token(header: str, payload: str, signature: str) -> bool:
    """Check that Base64 parts form a JSON header, a payload and a signature of valid length."""
    try:
        fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return False
    lengths = (
        _SIGNATURE_BYTES.get(str(fields.get("alg")), ())
        if isinstance(fields, dict)
        else ()
    )
    return len(decode_base64(signature)) in lengths and bool(decode_base64(payload))


def _parse_der_fields(data: memoryview) -> list[tuple[int, memoryview]] | None:
    """Parse DER fields into (tag, content) pairs. Return None unless they span ``data`` exactly."""
    fields, pos = [], 0
    while pos + 2 <= len(data):
        tag = data[pos]
        length = data[pos + 1]
        pos = pos + 2
        if length == 0x80:
            return None
        if length > 0x80:
            num_bytes = length - 0x80
            length = int.from_bytes(data[pos : pos + num_bytes], "big")
            pos = pos + num_bytes
        fields.append((tag, data[pos : pos + length]))
        pos += length
    return fields if pos == len(data) else None


def _has_valid_der_lengths(content: memoryview) -> bool:
    pending = [content]
    while pending:
        fields = _parse_der_fields(pending.pop())
        if fields is None:
            return False
        pending += [inner for tag, inner in fields if tag & 0x20]
    return True


def _is_openssh_body(data: bytes) -> bool:
    """Check for a cipher, KDF, KDF options, a key count of 1, then the public and private keys."""
    pos, lengths = 0, []
    for is_string in (True, True, True, False, True, True):
        lengths.append(int.from_bytes(data[pos : pos + 4], "big"))
        pos += 4 + is_string * lengths[-1]
    auth_tag_length = len(data) - pos
    return (
        lengths[3] == 1 and lengths[5] >= _MIN_KEY_BYTES and auth_tag_length in (0, 16)
    )
