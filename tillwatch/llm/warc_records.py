"""Serialize and parse WARC records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

READ_BYTES = 1 << 16

_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecordError(ValueError):
    """Raised when the bytes at an offset are not a valid WARC record."""


class Record(NamedTuple):
    """The record at ``offset``: headers keyed by lowercase name and a payload, or an error."""

    offset: int
    fields: dict[str, str]
    payload: bytes | None
    problem: str | None = None


def format_sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def compress_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a gzip member, adding length and block digest and omitting nulls."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(header + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield an archive's verified records in order, holding one in memory at a time.

    Corrupt data yields a record with ``problem`` set, and reading resumes at the next gzip member.
    """
    reader = _GzipMemberReader(stream)
    while (offset := reader.open_next()) is not None:
        try:
            fields, block = _read_header_and_block(reader)
            yield Record(offset, fields, _extract_verified_payload(fields, block))
        except (CorruptRecordError, zlib.error) as error:
            yield Record(offset, {}, None, str(error))
            reader.skip_damage(offset)


class _GzipMemberReader:
    """Reads a file's gzip members sequentially, decompressing only the bytes requested."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._pending = b""
        self._inflater = zlib.decompressobj(_GZIP)

    def open_next(self) -> int | None:
        """Open the next member and return its offset, or ``None`` at end of file."""
        self._inflater = zlib.decompressobj(_GZIP)
        self._pending = self._pending or self._stream.read(READ_BYTES)
        return self._stream.tell() - len(self._pending) if self._pending else None

    def read(self, size: int) -> bytes:
        """Read the next ``size`` decompressed bytes, or fewer if the member ends."""
        chunks, inflater = [], self._inflater
        while size > 0 and not inflater.eof:
            compressed = self._pending or self._stream.read(READ_BYTES)
            if not compressed:
                raise CorruptRecordError("the file ends inside a gzip member")
            chunks.append(inflater.decompress(compressed, size))
            self._pending = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            size -= len(chunks[-1])
        return b"".join(chunks)

    def skip_damage(self, offset: int) -> None:
        """Skip the corrupt member at ``offset``; if its end is unknown, scan for a gzip header."""
        if self._inflater.eof:
            return
        self._stream.seek(offset + 1)
        self._pending = window = b""
        while not self._pending and (chunk := self._stream.read(READ_BYTES)):
            window = window[1 - len(_GZIP_MAGIC) :] + chunk
            self._pending = b"".join(window.partition(_GZIP_MAGIC)[1:])


def _read_header_and_block(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    """A member's header fields, and the block that its Content-Length marks out."""
    data = reader.read(READ_BYTES)
    if not data.startswith(b"WARC/1."):
        raise CorruptRecordError("no WARC version line")
    while _BLANK_LINE not in data and (chunk := reader.read(len(data))):
        data += chunk
    header, _, data = data.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}

    if not re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", "")):
        raise CorruptRecordError("no usable Content-Length")
    content_length = int(fields["content-length"])
    # Request one extra byte to check that the member ends where the record does.
    data += reader.read(content_length + len(_BLANK_LINE) + 1 - len(data))
    if data[content_length:] != _BLANK_LINE:
        raise CorruptRecordError("the record does not end where Content-Length says")
    return fields, data[:content_length]


def _extract_verified_payload(fields: Mapping[str, str], block: bytes) -> bytes | None:
    """Verify the digests and return the block without its HTTP header.

    Returns ``None`` for a revisit, whose payload digest describes another record's payload.
    """
    _verify_digest(fields, "warc-block-digest", block)
    if fields.get("warc-type") == "revisit":
        return None
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _verify_digest(fields, "warc-payload-digest", payload)
    return payload


def _verify_digest(fields: Mapping[str, str], name: str, data: bytes) -> None:
    if name not in fields:
        return
    algorithm, _, expected_digest = fields[name].lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in _DIGEST_ALGORITHMS:
        raise CorruptRecordError(f"{name} uses an unknown algorithm")
    digest = hashlib.new(algorithm, data).digest()
    base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
    if expected_digest.rstrip("=") not in (base32_digest, digest.hex()):
        raise CorruptRecordError(f"{name} does not match")
