"""Encode and decode WARC 1.1 records, with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

LINE_END = b"\r\n"
BLANK_LINE = LINE_END * 2
GZIP_FORMAT = zlib.MAX_WBITS | 16
INFLATE_STEP = 2**16
MAX_HEADER_BYTES = 2**24


class CorruptArchiveError(ValueError):
    """Raised when an archive has invalid compressed data, invalid framing or a digest mismatch."""


class WarcRecord(NamedTuple):
    """A WARC record and the byte offset of its gzip member in the file. Header names are lowercased."""

    offset: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


def labelled_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as one gzip member, adding block length and digest headers and omitting null headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE,
        level,
        GZIP_FORMAT,
    )


def read_records(chunks: Iterable[bytes]) -> Iterator[WarcRecord]:
    """Yield verified records from an archive streamed in chunks of any size, holding one record in memory at a time."""
    reader = _GzipMemberReader(chunks)
    while reader.open_next():
        offset = reader.offset
        try:
            record = WarcRecord(offset, *_read_record(reader))
            _verify_digest(record.block, record.headers.get("warc-block-digest"))
            # Revisit and truncated records carry the digest of a full payload that they do not contain.
            if (
                record.headers.get("warc-type") != "revisit"
                and "warc-truncated" not in record.headers
            ):
                _verify_digest(
                    record.payload, record.headers.get("warc-payload-digest")
                )
        except (ValueError, zlib.error) as error:
            raise CorruptArchiveError(f"record at byte {offset}: {error}") from error
        yield record


class _GzipMemberReader:
    """Incrementally decompresses the gzip members of a stream."""

    def __init__(self, chunks: Iterable[bytes]):
        self.chunks = filter(None, chunks)
        self.waiting = b""
        self.offset = 0
        self.inflater = zlib.decompressobj(GZIP_FORMAT)

    def open_next(self) -> bool:
        self.waiting = self.waiting or next(self.chunks, b"")
        self.inflater = zlib.decompressobj(GZIP_FORMAT)
        return bool(self.waiting)

    def read(self) -> bytes:
        """Return the next decompressed chunk of the current member, or empty bytes once it is exhausted."""
        while not self.inflater.eof:
            compressed = self.waiting or next(self.chunks, b"")
            decompressed = self.inflater.decompress(compressed, INFLATE_STEP)
            self.waiting = (
                self.inflater.unused_data
                if self.inflater.eof
                else self.inflater.unconsumed_tail
            )
            self.offset += len(compressed) - len(self.waiting)
            if decompressed:
                return decompressed
            if not compressed and not self.inflater.eof:
                raise ValueError("the file ends inside a gzip member")
        return b""


def _read_record(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    """Read the current member's headers and block. The block is delimited by ``Content-Length``, not by its content."""
    buffer = bytearray()
    while (header_end := buffer.find(BLANK_LINE)) < 0:
        if len(buffer) > MAX_HEADER_BYTES or not (chunk := reader.read()):
            raise ValueError("the headers do not end")
        buffer += chunk
    headers = _parse_headers(buffer[:header_end].decode(errors="replace"))
    if not headers.get("content-length", "").isdigit():
        raise ValueError("no valid Content-Length")
    start = header_end + len(BLANK_LINE)
    end = start + int(headers["content-length"])
    while len(buffer) <= end + len(BLANK_LINE) and (chunk := reader.read()):
        buffer += chunk
    if buffer[end:] != BLANK_LINE:
        raise ValueError("the member does not end where Content-Length says")
    return headers, bytes(buffer[start:end])


def _parse_headers(text: str) -> dict[str, str]:
    version, *lines = text.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _verify_digest(content: bytes, expected: str | None) -> None:
    if expected is not None:
        algorithm, _, value = expected.partition(":")
        digest = hashlib.new(algorithm.lower().replace("-", ""), content).digest()
        if value.upper().rstrip("=") not in (
            base64.b32encode(digest).decode().rstrip("="),
            digest.hex().upper(),
        ):
            raise ValueError(f"the content does not have the digest {expected}")
