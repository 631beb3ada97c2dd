"""Serialization of WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import string
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension fields that link records to their source rows.
_PAGE_ID = "WARC-Page-ID"
_REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """A captured page, with the hex SHA-1 digest of its payload."""

    page_id: int | None
    url: str | None
    digest: str

    def record_id(self) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.target()} {self.page_id} {self.digest}').urn}>"

    def target(self) -> str:
        return quote(self.url or "about:blank", safe=string.punctuation)


class Record(NamedTuple):
    """A parsed record. Size and digest describe the full payload, even though revisit records omit it."""

    page_id: int | None
    target_uri: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def pack_record(
    page: Capture,
    payload: bytes,
    original: Capture | None,
    date: str,
    compression_level: int,
) -> bytes:
    """Serialize a response record, or a revisit record if an ``original`` with the same payload is given."""
    block = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(),
        "WARC-Date": date,
        "WARC-Target-URI": page.target(),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page.digest)).decode()}",
        _PAGE_ID: page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _build_gzip_member(fields, block + payload, compression_level)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id(),
        "WARC-Refers-To-Target-URI": original.target(),
        "WARC-Refers-To-Date": date,
        _REFERS_TO_PAGE_ID: original.page_id,
    }
    return _build_gzip_member(fields | revisit_fields, block, compression_level)


def unpack_record(member: bytes) -> Record:
    """Parse one record. A corrupt or truncated gzip member raises ``zlib.error``."""
    fields, body = _parse_header(zlib.decompress(member, _GZIP_WBITS))
    http_fields, payload = _parse_header(body[: int(fields["Content-Length"])])
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in (_PAGE_ID, _REFERS_TO_PAGE_ID)
    )
    return Record(
        page_id=page_id,
        target_uri=fields["WARC-Target-URI"],
        record_type=fields["WARC-Type"],
        refers_to=refers_to,
        payload_bytes=int(http_fields["Content-Length"]),
        payload_digest=base64.b32decode(
            fields["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex(),
        payload=payload if fields["WARC-Type"] == "response" else None,
    )


def _build_gzip_member(fields: dict, block: bytes, compression_level: int) -> bytes:
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    record = (
        _format_header("WARC/1.1", fields | {"Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return compressor.compress(record) + compressor.flush()


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_header(content: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = content.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body
