"""Stream WARC records to and from a single file, keeping one payload chunk in memory at a time."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import count
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b"
GZIP_WINDOW_BITS = 31
RECORD_TERMINATOR = b"\r\n\r\n"
VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")
# Longer headers are treated as corrupt, which bounds memory usage on malformed files.
MAX_HEADER_BYTES = 16 << 20
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Chunk(NamedTuple):
    """A payload chunk, with the running size and SHA-256 of the payload through this chunk."""

    record_number: int
    record_id: str | None
    chunk_number: int
    is_last: bool
    content: bytes
    bytes_so_far: int
    digest_so_far: str
    headers: dict[str, str] | None
    http_head: bytes | None
    intact: bool | None


def write_records(
    chunks: Iterable[tuple[bytes | None, bytes, bool]], sink: BinaryIO
) -> int:
    """Write each record as a gzip member and return the record count.

    Each chunk is (header, payload bytes, is_last). Only a record's first chunk has a header.
    """
    n_records = 0
    for header, content, is_last in chunks:
        if header is not None:
            compressor = zlib.compressobj(wbits=GZIP_WINDOW_BITS)
            sink.write(compressor.compress(header))
        sink.write(compressor.compress(content))
        if is_last:
            sink.write(compressor.compress(RECORD_TERMINATOR) + compressor.flush())
            n_records += 1
    return n_records


def read_records(file: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of every record in a plain or gzipped archive, at least one per record."""
    stream = _DecompressedStream(file)
    record_numbers = count()
    while line := stream.line(MAX_HEADER_BYTES):
        if VERSION_LINE.fullmatch(line):
            headers = _parse_header_fields(stream.head(MAX_HEADER_BYTES))
            yield from _record_chunks(
                stream, next(record_numbers), headers, chunk_bytes
            )
    if stream.damaged:
        yield from _record_chunks(stream, next(record_numbers), {}, chunk_bytes)


class _DecompressedStream:
    """Reader for an archive's uncompressed bytes that treats corrupt compressed data as EOF."""

    def __init__(self, file: BinaryIO) -> None:
        buffered = io.BufferedReader(file, 1 << 20)
        is_gzipped = buffered.peek(len(GZIP_MAGIC)).startswith(GZIP_MAGIC)
        self._source = (
            gzip.GzipFile(fileobj=buffered, mode="rb") if is_gzipped else buffered
        )
        self.damaged = False

    def take(self, size: int) -> bytes:
        return self._guarded(self._source.read, size)

    def line(self, limit: int) -> bytes:
        return self._guarded(self._source.readline, limit)

    def head(self, limit: int) -> bytes:
        """Read a header block, up to and including the next blank line."""
        lines = bytearray()
        while line := self.line(limit - len(lines)):
            lines += line
            if line in (b"\r\n", b"\n"):
                break
        return bytes(lines)

    def _guarded(self, read_fn, size: int) -> bytes:
        try:
            return b"" if self.damaged else read_fn(size)
        except (EOFError, gzip.BadGzipFile, zlib.error):
            self.damaged = True
            return b""


def _parse_header_fields(raw_header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", raw_header.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\n"))
    return {
        name.strip().lower(): value.strip(" \t\r")
        for name, colon, value in fields
        if colon
    }


def _record_chunks(
    stream: _DecompressedStream,
    record_number: int,
    headers: dict[str, str],
    chunk_bytes: int,
) -> Iterator[Chunk]:
    length_match = re.fullmatch(r"[0-9]{1,18}", headers.get("content-length", ""))
    remaining = int(length_match[0]) if length_match else 0
    http_head = None
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head = stream.head(min(remaining, MAX_HEADER_BYTES))
        remaining -= len(http_head)

    # A revisit declares the digest of another record's payload, so there is nothing to verify.
    algo, _, expected = headers.get("warc-payload-digest", "").lower().partition(":")
    verify = algo in DIGEST_ALGORITHMS and headers.get("warc-type") != "revisit"
    hashers = {
        name: hashlib.new(name) for name in {"sha256", algo if verify else "sha256"}
    }
    record_id = headers.get("warc-record-id")
    bytes_read = 0
    for chunk_number in count():
        read_size = min(remaining, chunk_bytes)
        content = stream.take(read_size)
        for hasher in hashers.values():
            hasher.update(content)
        remaining -= len(content)
        bytes_read += len(content)
        payload_fields = content, bytes_read, hashers["sha256"].hexdigest()
        if remaining and len(content) == read_size:
            yield Chunk(
                record_number,
                record_id,
                chunk_number,
                False,
                *payload_fields,
                None,
                None,
                None,
            )
            continue
        intact = (
            bool(length_match)
            and not remaining
            and (not verify or _digest_matches(hashers[algo], expected))
        )
        yield Chunk(
            record_number,
            record_id,
            chunk_number,
            True,
            *payload_fields,
            headers,
            http_head,
            intact,
        )
        return


def _digest_matches(hasher, expected: str) -> bool:
    """Check the computed digest against the expected one, which may be hex or base32 encoded."""
    base32 = base64.b32encode(hasher.digest()).decode().lower()
    return expected.rstrip("=") in (hasher.hexdigest(), base32.rstrip("="))
