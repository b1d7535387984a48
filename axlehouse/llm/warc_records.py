"""Serialize and parse individual WARC 1.1 records."""

import base64
import hashlib
import uuid
import zlib
from typing import NamedTuple

RECORD_COLUMNS = (
    "record_id string, record_type string, url string, page_id long, refers_to_record string,"
    " payload_digest string, payload binary"
)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_GZIP = 16 + zlib.MAX_WBITS


class Record(NamedTuple):
    """A WARC record. Revisit records have no ``payload``, only the referenced payload's digest."""

    record_id: str | None
    record_type: str | None
    url: str | None
    page_id: int | None
    refers_to_record: str | None
    payload_digest: str | None
    payload: bytes | None


def base32(digest: bytes) -> str:
    """Encode a digest in Base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


def record_id(*key_parts: object) -> str:
    """Derive a deterministic id from a record's contents, so any task can reference the record."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def build_record(record: Record, date: str) -> bytes:
    """Serialize a record as a standalone gzip member to allow random access."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _BLANK_LINE
    block += record.payload or b""
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": record.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": record.url,
        "WARC-Page-ID": record.page_id,
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "WARC-Refers-To": record.refers_to_record,
        "WARC-Profile": REVISIT_PROFILE if record.record_type == "revisit" else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(header + _BLANK_LINE + block + _BLANK_LINE, 1, _GZIP)


def parse_record(data: bytes) -> Record:
    """Parse one gzipped or uncompressed record, raising on truncation or a digest mismatch."""
    if data.startswith(b"\x1f\x8b"):
        data = zlib.decompress(data, _GZIP)
    header, _, body = data.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in pairs}
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ValueError("not a whole WARC record")

    record_type = fields.get("warc-type")
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    payload = None
    if record_type != "revisit":
        payload = body[:length]
        if fields.get("content-type", "").startswith("application/http"):
            payload = payload.partition(_BLANK_LINE)[2]
        actual_digest = hashlib.new(algorithm or "sha1", payload).digest()
        if digest and digest.upper() not in (
            base32(actual_digest),
            actual_digest.hex().upper(),
        ):
            raise ValueError("the payload does not match its digest")
        digest = digest or base32(actual_digest)
    page_id = fields.get("warc-page-id", "")
    return Record(
        fields.get("warc-record-id"),
        record_type,
        fields.get("warc-target-uri"),
        int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        fields.get("warc-refers-to"),
        digest or None,
        payload,
    )
