"""Streaming reader and writer for WARC 1.1 records in Zstandard archives (``.warc.zst``).

An archive may begin with a skippable frame containing an optionally compressed dictionary. Each
record is then one Zstandard frame, so it can be decompressed independently while common
boilerplate is still shared through the dictionary.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

import zstandard

_ZSTD_MAGIC = 0xFD2FB528
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER = struct.Struct("<II")
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("WARC-Record-ID", "WARC-Type", "WARC-Date", "Content-Length")
_FIELD_PATTERN = re.compile(r"([!#$%&'*+.^_`|~0-9A-Za-z-]+):[ \t]*([^\r\n]*)")
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**14


class WarcError(ValueError):
    """An archive or record is malformed."""


@dataclass(frozen=True)
class Record:
    """A WARC record: header fields and a content block."""

    fields: Mapping[str, str]
    block: bytes

    def field(self, name: str) -> str | None:
        """Look up a header field by case-insensitive name."""
        lower_name = name.lower()
        return next(
            (value for key, value in self.fields.items() if key.lower() == lower_name),
            None,
        )

    @property
    def payload(self) -> bytes:
        """The content block without any leading HTTP headers."""
        is_http = (self.field("Content-Type") or "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block

    def to_bytes(self) -> bytes:
        fields = {**self.fields, "Content-Length": len(self.block)}
        header = "\r\n".join(
            [_VERSIONS[-1], *(f"{name}: {value}" for name, value in fields.items())]
        )
        return b"".join([header.encode(), _BLANK_LINE, self.block, _BLANK_LINE])

    @classmethod
    def from_bytes(cls, content: bytes) -> Record:
        """Parse exactly one record, validating its version, fields, length and digests."""
        header, _, body = content.partition(_BLANK_LINE)
        version, *lines = re.sub(
            r"\r\n[ \t]+", " ", header.decode(errors="replace")
        ).split("\r\n")
        if version not in _VERSIONS:
            raise WarcError(f"unknown version line {version[:20]!r}")
        field_matches = [_FIELD_PATTERN.fullmatch(line.rstrip(" \t")) for line in lines]
        if not all(field_matches):
            raise WarcError("malformed header field")
        record = cls(
            dict(match.groups() for match in field_matches), body[: -len(_BLANK_LINE)]
        )
        if missing := [name for name in _MANDATORY_FIELDS if not record.field(name)]:
            raise WarcError(f"missing {', '.join(missing)}")
        length = record.field("Content-Length")
        if (
            not body.endswith(_BLANK_LINE)
            or length.zfill(20) != f"{len(record.block):020}"
        ):
            raise WarcError(f"the block does not have its Content-Length of {length}")
        _check_digest(record.field("WARC-Block-Digest"), record.block)
        if record.field("WARC-Type") != "revisit":
            _check_digest(record.field("WARC-Payload-Digest"), record.payload)
        return record


class ArchiveWriter:
    """Appends records to a new archive."""

    def __init__(
        self, stream: BinaryIO, dictionary: bytes | None, level: int = 3
    ) -> None:
        self._stream = stream
        compression_dict = (
            zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        )
        self._compressor = zstandard.ZstdCompressor(
            level, compression_dict, write_checksum=True
        )
        if dictionary:
            compressed = zstandard.compress(dictionary)
            stream.write(
                _SKIPPABLE_HEADER.pack(_DICTIONARY_MAGIC, len(compressed)) + compressed
            )

    def write(self, record: Record) -> None:
        self._stream.write(self._compressor.compress(record.to_bytes()))


def read_archive(stream: BinaryIO) -> Iterator[tuple[int, Record | WarcError]]:
    """Yield each frame's offset with its parsed record, or with the error found there.

    Reading continues after an invalid record. It stops at a corrupt frame, because the next frame
    cannot be located.
    """
    frames = _FrameReader(stream)
    try:
        for content in frames:
            try:
                yield frames.offset, Record.from_bytes(content)
            except WarcError as error:
                yield frames.offset, error
    except (WarcError, zstandard.ZstdError) as error:
        yield frames.offset, WarcError(f"bad frame: {error}")


class _FrameReader:
    """Iterates over a stream's decompressed frames. ``offset`` is the current frame's start."""

    def __init__(self, stream: BinaryIO) -> None:
        self.offset = 0
        self._stream = stream
        self._bytes_read = 0
        self._unused = b""
        self._decompressor = zstandard.ZstdDecompressor()

    def __iter__(self) -> Iterator[bytes]:
        while magic_bytes := self._peek(4):
            self.offset = self._bytes_read - len(self._unused)
            magic = int.from_bytes(magic_bytes, "little")
            if magic == _ZSTD_MAGIC:
                yield self._decode()
            elif magic in _SKIPPABLE_MAGICS:
                _, size = _SKIPPABLE_HEADER.unpack(self._take(_SKIPPABLE_HEADER.size))
                content = self._take(size)
                if magic == _DICTIONARY_MAGIC:
                    self._load_dictionary(content)
            else:
                raise WarcError("not Zstandard")

    def _load_dictionary(self, content: bytes) -> None:
        if self.offset:
            raise WarcError("a dictionary may only stand at the start")
        if int.from_bytes(content[:4], "little") == _ZSTD_MAGIC:
            content = self._decompressor.decompressobj().decompress(content)
        self._decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(content)
        )

    def _decode(self) -> bytes:
        decompressor = self._decompressor.decompressobj()
        chunks = []
        while not decompressor.eof:
            if not self._peek(1):
                raise WarcError("truncated")
            chunks.append(decompressor.decompress(self._unused))
            self._unused = decompressor.unused_data
        return b"".join(chunks)

    def _peek(self, size: int) -> bytes:
        while (bytes_needed := size - len(self._unused)) > 0:
            chunk = self._stream.read(max(bytes_needed, _READ_BYTES))
            if not chunk:
                break
            self._bytes_read += len(chunk)
            self._unused += chunk
        return self._unused[:size]

    def _take(self, size: int) -> bytes:
        content, self._unused = self._peek(size), self._unused[size:]
        if len(content) < size:
            raise WarcError("truncated")
        return content


def _check_digest(expected_digest: str | None, content: bytes) -> None:
    """Verify a hex or Base32 digest. Missing digests and unknown algorithms are skipped."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if value != digest.hex() and value.rstrip("=") != _base32(digest):
            raise WarcError(f"the content does not have its {algorithm} digest")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")
