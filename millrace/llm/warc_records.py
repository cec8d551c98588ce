"""Encode and decode WARC 1.1 records, each compressed as a separate gzip member."""

import base64
import hashlib
import re
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote, unquote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 31
_UNSAFE_IN_URI = re.compile(r"[^!-~]+")
_NO_URL = "about:blank"


class Capture(NamedTuple):
    """A page stored in a WARC record. Revisits omit ``payload`` but keep its size and digest."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest, following the WARC convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def encode(
    capture: Capture, warc_record_id: str, response_id: str, date: str, level: int
) -> bytes:
    """Serialize a capture as a response record, or as a revisit that references ``response_id``.

    Extension fields store page ids and any URL that ``WARC-Target-URI`` cannot represent exactly.
    """
    target_uri = _UNSAFE_IN_URI.sub(
        lambda match: quote(match[0]), capture.url or _NO_URL
    )
    is_uri_lossless = capture.url is None or capture.url == target_uri != _NO_URL
    is_revisit = capture.record_type == "revisit"
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": capture.payload_bytes,
    }
    block = _header("HTTP/1.1 200 OK", http_headers) + (capture.payload or b"")
    warc_headers = {
        "WARC-Type": capture.record_type,
        "WARC-Record-ID": warc_record_id,
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{capture.payload_digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": response_id if is_revisit else None,
        "Page-ID": capture.page_id,
        "Page-URL": None if is_uri_lossless else quote(capture.url),
        "Refers-To-Page-ID": capture.refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return zlib.compress(
        _header("WARC/1.1", warc_headers) + block + b"\r\n\r\n", level, _GZIP_WBITS
    )


def decode(gzip_member: bytes) -> Capture:
    """Deserialize a record written by :func:`encode`. Raises ``ValueError`` if it is corrupt."""
    try:
        warc_headers, body = _split_header(zlib.decompress(gzip_member, _GZIP_WBITS))
    except zlib.error as error:
        raise ValueError(f"not a whole gzip member: {error}") from error
    http_headers, payload = _split_header(body[: int(warc_headers["Content-Length"])])
    size = int(http_headers["Content-Length"])
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = warc_headers["WARC-Type"] == "response"
    if is_response and (len(payload), payload_digest(payload)) != (size, digest):
        raise ValueError(
            f"the payload of {warc_headers['WARC-Record-ID']} does not match its header"
        )
    page_id, refers_to = (
        int(warc_headers[name]) if name in warc_headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    target_uri = (
        None
        if warc_headers["WARC-Target-URI"] == _NO_URL
        else warc_headers["WARC-Target-URI"]
    )
    url = (
        unquote(warc_headers["Page-URL"]) if "Page-URL" in warc_headers else target_uri
    )
    stored_payload = payload if is_response else None
    return Capture(
        page_id, url, warc_headers["WARC-Type"], refers_to, size, digest, stored_payload
    )


def _header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _split_header(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body
