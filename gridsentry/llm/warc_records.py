"""WARC 1.1 record encoding and parsing. Lengths and digests are always computed, never copied."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

VERSION_LINE = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_FRAMING = 16 + zlib.MAX_WBITS


@dataclass(frozen=True)
class Record:
    """A WARC record's header fields and content block."""

    fields: Mapping[str, str]
    block: bytes

    def compressed(self, level: int) -> bytes:
        """Encode the record as a gzip member, omitting the timestamp for deterministic output."""
        integrity_fields = {
            "WARC-Block-Digest": digest(self.block),
            "Content-Length": str(len(self.block)),
        }
        encoded = (
            encode_header(VERSION_LINE, {**self.fields, **integrity_fields})
            + self.block
            + _BLANK_LINE
        )
        return zlib.compress(encoded, level, _GZIP_FRAMING)

    def http_message(self) -> tuple[dict[str, str], bytes]:
        """Parse the block as an HTTP response and return its headers and payload."""
        header, _, payload = self.block.partition(_BLANK_LINE)
        return _parse_fields(header.split(b"\r\n")[1:]), payload


def digest(data: bytes) -> str:
    """Return the base32 SHA-1 digest of ``data``, prefixed with ``sha1:``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def record_id(*key_parts: object) -> str:
    """Derive a deterministic record id from the given values."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def encode_header(first_line: str, fields: Mapping[str, str]) -> bytes:
    """Encode a WARC or HTTP header: the first line, the header fields and a blank line."""
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of a decompressed archive. Raise ``ValueError`` on a corrupt record."""
    while first_line := stream.readline():
        lines = []
        while line := stream.readline().rstrip(b"\r\n"):
            lines.append(line)
        fields = _parse_fields(lines)
        block = stream.read(int(fields["Content-Length"]))
        has_valid_framing = (
            first_line.startswith(b"WARC/") and stream.read(4) == _BLANK_LINE
        )
        if not has_valid_framing or fields["WARC-Block-Digest"] != digest(block):
            raise ValueError(f"record {fields.get('WARC-Record-ID')} is damaged")
        yield Record(fields, block)


def _parse_fields(lines: list[bytes]) -> dict[str, str]:
    return {
        name: value
        for name, _, value in (line.decode().partition(": ") for line in lines)
    }
